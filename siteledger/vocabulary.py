"""Domain constants used in accounting data, logs and crew reports."""

# The default region's code, as embedded in site names such as NS0000012.
DEFAULT_REGION = "NS"

# The sub-number of an asset's main record. Every other sub-number is an add-on.
MAIN_RECORD_SUB_NO = "0"

# Placeholder for materials that have no asset number.
NO_ASSET_PLACEHOLDER = "ТМЦ"

# The string that exports use for null values.
NULL_TEXT = "null"

# Placeholder that crews enter when the destination has not been decided.
UNDECIDED_LOCATION = "Уточняется"

# Snapshot workbook types: fixed-asset register and warehouse stock.
REGISTER_KIND = "ОС"
STOCK_KIND = "ТМЦ"

# Sheet names in a crew report.
INSTALL_SHEET = "монтаж"
REMOVAL_SHEET = "демонтаж"
# The first data row of each sheet in the blank report template.
FIRST_TEMPLATE_ROWS = {INSTALL_SHEET: 9, REMOVAL_SHEET: 6}

# The item types of a movement request.
INSTALL_ITEM = "montage"
REMOVAL_ITEM = "demontage"

# The states of an installed material.
NEW_MATERIAL = "новое"
USED_MATERIAL = "б/у"

# The warehouse codes of each contractor.
CONTRACTORS = {
    "c1": ("KZ01", "K026"),
    "c2": ("KZ02", "K046"),
    "c3": ("KZ03", "K018"),
}
DEFAULT_CONTRACTOR = "c1"
CENTRAL_WAREHOUSE = "KZ01"
