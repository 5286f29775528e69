"""Layouts of the files on the shared drive: column letters, headers and header rows."""

from siteledger.sources.workbooks import SheetLayout
from siteledger.vocabulary import INSTALL_SHEET, REMOVAL_SHEET

REGISTER = SheetLayout(
    {"asset_id": "D", "sub_no": "E", "asset_name": "G", "batch": "N", "site": "O"}
)

STOCK = SheetLayout(
    {"warehouse": "D", "material_name": "E", "batch": "I", "qty": "J", "wbs": "K"}
)

TRANSPORT = SheetLayout({"site": "H", "chassis_type": "I", "board_type": "J"})

RETURNS = SheetLayout(
    {
        "asset_id": "ОС",
        "asset_name": "Название основного средства",
        "site": "БС",
        "destination": "Куда ",
        "contractor_code": "Код ПО",
        "qty": "Кол-во",
        "remark": "Комментарий логиста",
        "request_no": "№ заявки",
    },
    by_header=True,
)

INSTALLS = SheetLayout(
    {
        "material_name": "A",
        "work_type": "B",
        "site": "C",
        "qty": "D",
        "material_state": "E",
    },
    sheet=INSTALL_SHEET,
    header_row=7,
    expected={"C": "БС"},
)

REMOVALS = SheetLayout(
    {"asset_id": "A", "asset_name": "B", "origin": "C", "destination": "D"},
    sheet=REMOVAL_SHEET,
    header_row=5,
    expected={"C": "NS___"},
)

# A term list has a single column, used as the rule name and as both patterns.
RULE_LIST = SheetLayout(
    {"rule_name": "name list", "field_pattern": "hw list", "book_pattern": "os list"},
    by_header=True,
    alternatives=[
        {"rule_name": "hw list", "field_pattern": "hw list", "book_pattern": "hw list"}
    ],
)

# Column mapping for the radio hardware export, shared by the archives and the database.
RADIO_EXPORT_HEADERS = {
    "region_code": "Region",
    "site": "SiteName",
    "unit_type": "inventoryUnitType",
}
