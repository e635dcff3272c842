"""Build prompts and retrieval quality metrics from each question's final hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import fill_template, one_line_preview

# Arabic prompt template: "answer from the following context only", the context, the question, "the answer:".
PROMPT_TEMPLATE = "اجب على السؤال من السياق التالي فقط.\n\nالسياق:\n{context}\n\nالسؤال: {question}\nالجواب:"


def prompts(
    questions: DataFrame, hits: DataFrame, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Build one ``prompt`` per question from its top hits, numbered by rank, plus a one-line ``preview``."""
    entries = F.collect_list(
        F.struct("rank", fill_template("[{rank}] {text}").alias("entry"))
    )
    contexts = hits.groupBy("question_id").agg(
        F.array_join(F.sort_array(entries)["entry"], "\n").alias("context")
    )
    return (
        questions.join(contexts, "question_id", "left")
        .select("question_id", fill_template(template).alias("prompt"))
        .withColumn("preview", one_line_preview("prompt"))
    )


def metrics(
    questions: DataFrame,
    hits: DataFrame,
    similarity_threshold: float = 0.3,
    min_precision: float = 0.5,
) -> DataFrame:
    """Compute the hit count, context precision, mean ``similarity`` and a ``good`` flag for each question.

    Context precision is the fraction of hits whose similarity exceeds `similarity_threshold`.
    """
    hit_stats = hits.groupBy("question_id").agg(
        F.count("*").cast("int").alias("hits"),
        F.bround(
            F.avg((F.col("similarity") > similarity_threshold).cast("int")), 2
        ).alias("context_precision"),
        F.bround(F.avg("similarity"), 2).alias("avg_similarity"),
    )
    flagged_stats = hit_stats.withColumn(
        "good", F.col("context_precision") >= min_precision
    )
    return (
        questions.select("question_id")
        .join(flagged_stats, "question_id", "left")
        .fillna({"hits": 0, "good": False})
    )
