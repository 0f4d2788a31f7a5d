"""The raw tables of a corpus and their declared schemas."""

from fleetlake.sources.tables import RawTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

DOCUMENTS = RawTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = RawTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = RawTable("benchmark", "item_id bigint, text string")
PAGES = RawTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = RawTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
