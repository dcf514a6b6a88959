"""Constants for the group chart of accounts. Group-specific settings are in ``tieout.rules``."""

# Account classes, identified by the first letter of a group account.
ASSET = "A"
LIABILITY = "P"
RESULT = "R"
ACCOUNT_CLASSES = (ASSET, LIABILITY, RESULT)

# Flow codes: the movement type of an amount.
OPENING_FLOW = "F00"
RESULT_FLOW = "F10"
DEFAULT_FLOW = "F15"
ADDITION_FLOW = "F20"
DISPOSAL_FLOWS = ("F30", "F32")
TRANSFER_FLOW = "F45"
CURRENCY_FLOW = "F80"
CLOSING_FLOW = "F99"

# Partner code for all counterparties outside the group, and its consolidation method.
THIRD_PARTIES = "S9999"
EXTERNAL_METHOD = "External"

# Currency basis of an export.
GROUP_BASIS = "EUR"
LOCAL_BASIS = "LC"

# Source of a ledger row.
JOURNAL_SOURCE = "SAP"
PACKAGE_GAP_SOURCE = "Differences"
CONSOLIDATION_GAP_SOURCE = "Differences Consol"

# Entry types of the revalued ledger.
ORIGINAL = "Original"
REVALUATION = "Revaluation"

# Placeholders used in published ledgers for a missing code, text or G/L account.
NO_CODE = "-"
NO_TEXT = "na"
NO_GL_ACCOUNT = "0"
