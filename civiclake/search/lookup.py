"""Direct lookup for questions that mention a request id, which ranked search tends to miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.schema import KEY
from civiclake.search.documents import build_event_documents

_REQUEST_ID_MENTION_PATTERN = (
    r"(?<![A-Za-z0-9])(?i:GOV)-([0-9]{4}-[0-9]{4})(?![A-Za-z0-9])"
)


def extract_request_ids(text: Column | str) -> Column:
    """Return the distinct request ids in `text`, in upper case."""
    numbers = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_REQUEST_ID_MENTION_PATTERN), 1)
    )
    return F.transform(numbers, lambda number: F.concat(F.lit("GOV-"), number))


def answer_by_id(questions: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per question and mentioned request id, with a ``found`` flag and the document ``text``."""
    mentions = materialize(
        questions.select(
            "question_id", F.explode(extract_request_ids("question")).alias(KEY)
        ).distinct()
    )
    documents = build_event_documents(
        join_lookup(records, mentions.select(KEY).distinct(), [KEY], "left_semi")
    )
    return join_lookup(mentions, documents, [KEY], "left").select(
        "question_id", KEY, F.col("text").isNotNull().alias("found"), "text"
    )
