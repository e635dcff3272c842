"""Render events as documents and split them into overlapping chunks for search.

Documents are keyed by ``row_no``, their position in the input, and chunks by ``row_no`` and ``pos``. These keys
also define the corpus order used to break ties. ``chunk_id`` is a human-readable label and need not be unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import collapse_whitespace, fill_template, sentences
from civiclake.operators.ranking import first_per_key
from civiclake.schema import FIELDS, KEY

CHUNK_KEY = ("row_no", "pos")

# Arabic event document template: organiser, event type, title, location, dates and request id.
DOCUMENT_TEMPLATE = (
    "نظمت {entity} فعالية {event_type} بعنوان {title}. "
    "المكان: {venue} ({venue_type}) في مدينة {city}. "
    "التاريخ من {start_date} الى {end_date} ورقم الطلب {request_id}."
)


def deduplicate_requests(records: DataFrame) -> DataFrame:
    """Keep the first record of each request for indexing."""
    return first_per_key(records.select("row_no", *FIELDS), [KEY], ["row_no"])


def render(records: DataFrame, template: str = DOCUMENT_TEMPLATE) -> DataFrame:
    """Render one document per record. Whitespace is collapsed only in the title; nulls become empty strings."""
    return records.select(
        "row_no",
        KEY,
        fill_template(template, title=collapse_whitespace("title")).alias("text"),
    )


def build_event_documents(records: DataFrame) -> DataFrame:
    return render(deduplicate_requests(records))


def chunk(documents: DataFrame) -> DataFrame:
    """Split ``text`` into one chunk per sentence, containing that sentence and the next. Blank documents are dropped."""
    passthrough_cols = [name for name in documents.columns if name != "text"]
    with_sentences = documents.select(
        *passthrough_cols, sentences("text").alias("first")
    )
    sentence_pairs = F.arrays_zip(
        "first", F.slice("first", 2, F.size("first")).alias("second")
    )
    return with_sentences.select(
        *passthrough_cols, F.posexplode(sentence_pairs).alias("pos", "pair")
    ).select(
        *passthrough_cols,
        "pos",
        F.concat_ws(" ", "pair.first", "pair.second").alias("text")
    )


def build_event_chunks(documents: DataFrame) -> DataFrame:
    """Split event documents into chunks and add a ``chunk_id`` column."""
    return chunk(documents).withColumn("chunk_id", fill_template("{request_id}_{pos}"))
