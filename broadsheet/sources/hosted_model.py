"""Call a hosted LLM from Spark tasks, caching responses to avoid paying for duplicate prompts."""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod

from broadsheet.functions.text import sha256
from broadsheet.operators.skew import salted_join
from broadsheet.session import (
    materialize,
    parallelism,
    limit_python_batch_size,
    new_work_dir,
)
from broadsheet.sources.tables import KeyedTable

# If a task is lost, all of its prompts are sent and billed again.
QUESTIONS_PER_TASK = 1_000


@dataclass(frozen=True)
class PromptSpec:
    """A system prompt, an optional response JSON schema, and a `(response, text)` validator."""

    instructions: str
    reply_schema: dict | None = None
    accepts: Callable[[str, str], bool] = lambda response, _text: bool(response)


# Sends a prompt and one input text to a model, and yields the response in chunks.
Client = Callable[[PromptSpec, str], Iterable[str]]


class ReplyCutOff(RuntimeError):
    """Raised when a response is truncated by the token limit, an interruption or a disconnect."""


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for the widely supported streaming chat-completions API.

    The API key is read from the executors' environment, so it never appears in query plans or logs.
    """

    url: str
    model: str
    key_variable: str = "MODEL_API_KEY"
    timeout_seconds: float = 120

    def __call__(self, prompt: PromptSpec, text: str) -> Iterator[str]:
        messages = [("system", prompt.instructions), ("user", text)]
        body = {
            "model": self.model,
            "stream": True,
            "messages": [
                {"role": role, "content": content} for role, content in messages
            ],
        }
        if prompt.reply_schema:
            schema = {"name": "reply", "schema": prompt.reply_schema}
            body["response_format"] = {"type": "json_schema", "json_schema": schema}
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        finish_reason = None
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            for line in response:
                event = line.removeprefix(b"data:").strip()
                if event.startswith(b"{"):
                    for choice in json.loads(event)["choices"]:
                        finish_reason = choice.get("finish_reason") or finish_reason
                        yield choice["delta"].get("content") or ""
        if finish_reason != "stop":
            raise ReplyCutOff(finish_reason or "the stream ended early")


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts and the initial delay for exponential backoff."""

    attempts: int = 3
    first_pause_seconds: float = 1.0

    def ask(self, client: Client, prompt: PromptSpec, text: str) -> dict:
        """Call the model with retries and return the first usable result, or else the last one."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            response, error = "", None
            try:
                response = (
                    "".join(client(prompt, text)).encode(errors="replace").decode()
                )
            except Exception as exc:
                error = type(exc).__name__
            if usable := error is None and prompt.accepts(response, text):
                break
        return {"reply": response, "call_error": error, "usable": usable}


class HostedModel:
    """A model `client` with a response cache stored in the table at `cache_path`."""

    _SCHEMA = "question_key string, reply string, call_error string, usable boolean"

    def __init__(
        self,
        spark: SparkSession,
        client: Client,
        cache_path: str,
        retry_policy: RetryPolicy = RetryPolicy(),
        calls_per_task: int = 4,
    ):
        self.client = client
        self.retries = retry_policy
        self.calls_per_task = calls_per_task
        self.replies = KeyedTable(spark, cache_path, self._SCHEMA, ["question_key"])

    def ask(self, df: DataFrame, prompt: PromptSpec, text: str) -> DataFrame:
        """Replace the column named by `text` with the model's `reply`, `call_error` and `usable`.

        Inputs are deduplicated, and those with a usable cached response are not sent again.
        Responses are upserted in batches of one task per core, so a failed job keeps most of the
        responses it paid for, and actions on the result trigger no further model calls.
        """
        cache_key = sha256(concat(sha256(lit(prompt.instructions)), text))
        df = materialize(df.withColumn("question_key", cache_key))
        spark = df.sparkSession
        num_tasks = parallelism(df.sparkSession)
        cache_misses = materialize(
            df.select("question_key", text)
            .distinct()
            .join(self.replies.read().filter("usable"), "question_key", "anti")
        )
        num_batches = -(-cache_misses.count() // (num_tasks * QUESTIONS_PER_TASK))
        staging_path = new_work_dir(spark, "questions")
        batched_df = cache_misses.withColumn(
            "instalment", pmod(F.hash("question_key"), lit(num_batches))
        )
        batched_df.hint("rebalance", "instalment").write.partitionBy(
            "instalment"
        ).parquet(staging_path)
        staged_df = spark.read.schema(batched_df.schema).parquet(staging_path)
        for batch_id in range(num_batches):
            current_batch = staged_df.filter(col("instalment") == batch_id).repartition(
                num_tasks
            )
            with limit_python_batch_size(spark):
                self.replies.upsert(self._call(current_batch, prompt, text))
        keyed_df = df.drop(text)
        result_df = salted_join(
            keyed_df, self.replies.read(), ["question_key"], keyed_df.columns
        )
        return result_df.drop("question_key")

    def _call(self, df: DataFrame, prompt: PromptSpec, text: str) -> DataFrame:
        client = self.client
        retry_policy = self.retries
        calls_per_task = self.calls_per_task

        def call_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {"reply": "string", "call_error": "string", "usable": "bool"}
            )
            with ThreadPoolExecutor(calls_per_task) as pool:
                for batch in batches:
                    texts = batch[text].to_pylist()
                    results = pool.map(
                        lambda input_text: retry_policy.ask(client, prompt, input_text),
                        texts,
                    )
                    result_batch = pa.RecordBatch.from_pylist(list(results), schema)
                    yield result_batch.add_column(
                        0, "question_key", batch["question_key"]
                    )

        return df.mapInArrow(call_model, self._SCHEMA)
