"""Domain terms used by the source systems and report consumers. Most values are in Czech."""

# Payer states in the journal's `stav` column, in migration lifecycle order.
NEW = "nový"
VERIFIED = "ověřeno"
PLANNED = "naplánováno"
RUNNING = "probíhá"
DONE = "hotovo"
FAILED = "chyba"
PAUSED = "pozastaveno"
CANCELLED = "storno"
PAYER_STATES = (NEW, VERIFIED, PLANNED, RUNNING, DONE, FAILED, PAUSED, CANCELLED)

# Service states in the snapshots' `service_state` column.
ACTIVE = "ACTIVE"
PENDING = "PENDING"
SUSPENDED = "SUSPENDED"
DEACTIVATED = "DEACTIVATED"

# Service report sheets: excluding cancelled payers, including them, and the SQL queries used.
DETAIL_SHEET = "Detail"
SUMMARY_SHEET = "Souhrn"
QUERIES_SHEET = "SQL_dotazy"

# Comparison report sheets: new and missing rows, changed cells, and ambiguous keys.
ONE_SIDED_SHEET = "Nové_Chybějící"
CHANGES_SHEET = "Rozdíly"
AMBIGUOUS_SHEET = "Nejednoznačné"

# The only sheet in the cancellation report.
CANCELLATIONS_SHEET = "Storna"

# Report headers: row source, changed column name, query name and query text.
SOURCE_HEADER = "Zdroj"
COLUMN_HEADER = "Sloupec"
QUERY_NAME_HEADER = "Dotaz"
QUERY_TEXT_HEADER = "SQL"

# A payer's customer and account references, and the journal columns that identify an account.
REFERENCE_COLUMNS = ("cu_ref_no", "ca_ref_no")
ACCOUNT_KEY_COLUMNS = ("id_platce", *REFERENCE_COLUMNS)
