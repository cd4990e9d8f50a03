"""Build grounded prompts from retrieved documents and generate answers with a language model."""

import json
import math
import os
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.config import Answering
from tillcast.errors import SettingsError
from tillcast.functions.columns import to_aliased_columns
from tillcast.sources import scratch
from tillcast.sources.versioned import VersionedTable, build_id_range_partition_expr

N_SOURCES = 3
SOURCE_EXCERPT_LENGTH = 200
FALLBACK_ANSWER = "I couldn't find relevant information to answer that question."
PROMPT_INSTRUCTION = (
    "You help planners at a consumer-goods seller understand their sales. Use only the context "
    "below. Respect every filter that the question mentions, such as a year, region, category, "
    "brand or product. Quote the figures that you rely on, and say so if they do not settle the "
    "question."
)

LanguageModel = Callable[[str], str]

_RETRYABLE_FAILURES = ("connection", "rate_limit")
_ANSWER_RESULT_TYPE = pa.struct(
    {"answer": pa.string(), "failure": pa.string(), "error": pa.string()}
)


def with_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``hits`` array to each question, sorted nearest first and empty if nothing matched."""
    fields = ["rank_no", *hits.drop("question_id", "rank_no").columns]
    hits_by_question = hits.groupBy("question_id").agg(
        sort_array(collect_list(struct(*fields))).alias("hits")
    )
    joined = questions.join(hits_by_question, "question_id", "left")
    return joined.withColumn("hits", coalesce("hits", array()))


def build_prompts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``hits``, ``doc_ids``, ``context``, ``sources``, ``prompt`` and ``fallback`` columns.

    ``hits`` is the output of ``nearest`` and must include ``content``. The context contains the
    full document texts; sources are short excerpts for display. Questions without hits get a null
    prompt and the fallback answer.
    """
    excerpt_lambda = f"text -> left(text, {SOURCE_EXCERPT_LENGTH}) || '...'"
    context_exprs = {
        "doc_ids": "hits.doc_id",
        "context": r"IF(size(hits) > 0, array_join(hits.content, '\n'), NULL)",
        "sources": f"transform(slice(hits.content, 1, {N_SOURCES}), {excerpt_lambda})",
    }
    prompt = concat(
        lit(f"{PROMPT_INSTRUCTION}\n\n=== CONTEXT ===\n"),
        "context",
        lit("\n\nQuestion: "),
        coalesce("question", lit("")),
    )
    questions_with_hits = with_hits(questions, hits)
    return questions_with_hits.select("*", *to_aliased_columns(context_exprs)).select(
        "*",
        prompt.alias("prompt"),
        when(col("context").isNull(), FALLBACK_ANSWER).alias("fallback"),
    )


def generate_answers(
    prompts: DataFrame, model: LanguageModel, settings: Answering
) -> DataFrame:
    """Call the model for each prompt from ``build_prompts``, at most ``concurrency`` at a time.

    Connection errors and rate limits are retried with exponential backoff. A question that still
    fails keeps its sources, with ``failure`` set to 'connection', 'rate_limit', 'credentials' or
    'other' and the message in ``error``. Persist the result, or every action calls the model again.
    """

    def call_with_retries(prompt: str) -> dict[str, str]:
        for attempt in range(1, settings.attempts + 1):
            try:
                return {"answer": model(prompt).strip()}
            except Exception as error:
                failure = _classify_failure(error)
                if failure not in _RETRYABLE_FAILURES or attempt == settings.attempts:
                    return {"failure": failure, "error": str(error)}
            time.sleep(settings.pause_seconds * 2 ** (attempt - 1))

    @arrow_udf("struct<answer: string, failure: string, error: string>")
    def answer_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                call_with_retries(prompt) if prompt else {}
                for prompt in batch.to_pylist()
            ],
            _ANSWER_RESULT_TYPE,
        )

    repartitioned = prompts.repartition(settings.concurrency, "question_id")
    return repartitioned.withColumn("outcome", answer_udf("prompt")).selectExpr(
        "question_id",
        "coalesce(outcome.answer, fallback) AS answer",
        "doc_ids",
        "sources",
        "outcome.failure",
        "outcome.error",
    )


def generate_missing_answers(
    prompts: DataFrame, table: VersionedTable, model: LanguageModel, settings: Answering
) -> DataFrame:
    """Run ``generate_answers`` on questions not yet answered in ``table`` and upsert the results.

    A question is reprocessed if it previously failed or its prompt has changed.
    """
    join_keys = ["question_id", "prompt_hash"]
    prompts = scratch.checkpointed(
        prompts.withColumn("prompt_hash", xxhash64("prompt"))
    )
    pending = prompts
    if table.exists:
        answered = table.read().filter("failure IS NULL")
        pending = scratch.checkpointed(prompts.join(answered, join_keys, "left_anti"))
    n_commits = max(
        math.ceil(pending.count() / settings.questions_per_commit), not table.exists
    )
    for commit_no in range(n_commits):
        batch = pending.filter(
            f"pmod(xxhash64(question_id), {n_commits:d}) = {commit_no}"
        )
        answers = generate_answers(batch, model, settings).join(
            batch.select(join_keys), "question_id"
        )
        answers = scratch.stage_as_parquet(answers, "answers")
        if table.exists:
            table.upsert(answers, ["question_id"])
        else:
            table.create(answers, build_id_range_partition_expr(prompts, "question_id"))
    return table.read().join(prompts, join_keys, "left_semi").drop("prompt_hash")


def _classify_failure(error: Exception) -> str:
    status = getattr(error, "status_code", None) or getattr(error, "status", None)
    if status in (401, 403):
        return "credentials"
    if status == 429:
        return "rate_limit"
    is_unavailable = (
        status >= 500 if isinstance(status, int) else isinstance(error, OSError)
    )
    return "connection" if is_unavailable else "other"


@dataclass(frozen=True)
class ChatEndpoint:
    """A ``LanguageModel`` that calls a chat-completions HTTP API."""

    settings: Answering

    def __post_init__(self) -> None:
        if not (self.settings.url and self.settings.model):
            raise SettingsError(
                "set answering.url and answering.model to generate answers"
            )

    def __call__(self, prompt: str) -> str:
        settings = self.settings
        headers = {"Content-Type": "application/json"}
        if settings.key_variable:
            headers["Authorization"] = (
                f"Bearer {os.environ.get(settings.key_variable, '')}"
            )
        body = {
            "model": settings.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": settings.temperature,
            "max_tokens": settings.max_tokens,
        }
        request = urllib.request.Request(
            settings.url, json.dumps(body).encode(), headers
        )
        with urllib.request.urlopen(
            request, timeout=settings.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]
