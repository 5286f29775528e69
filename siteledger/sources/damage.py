"""Error handling that distinguishes invalid input files from bugs in the code that reads them."""

from __future__ import annotations

import csv
import lzma
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

# Exceptions that the standard library's ZIP, XML, CSV and text readers raise on corrupt input.
_READER_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ParseError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    OverflowError,
)


class InvalidFileError(Exception):
    """Raised when a file is corrupt or has an unexpected layout. Any other error during decoding fails the task."""

    def __init__(self, status: str, error: str):
        super().__init__(error)
        self.status = status


def unreadable(error: str) -> InvalidFileError:
    """Build the ``InvalidFileError`` for a corrupt file."""
    return InvalidFileError("unreadable", error)


@contextmanager
def reading() -> Iterator[None]:
    """Re-raise standard library reader errors as ``InvalidFileError``. Wrap only the reader's own calls."""
    try:
        yield
    except _READER_ERRORS as error:
        raise unreadable(f"{type(error).__name__}: {error}") from error
