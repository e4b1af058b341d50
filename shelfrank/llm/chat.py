"""Format conversations as training windows that fit a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm import chat_template
from shelfrank.llm.piece_model import load_processor
from shelfrank.llm.words import to_valid_text
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import add_large_group_positions
from shelfrank.sources.scratch import materialize_with_metrics

# Values of the ``purpose`` column, in their sort order within a section.
_SYSTEM, _HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns int, n_repeated int, is_last boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, n_tokens bigint"
)
_DIGEST_SCHEMA = (
    "digests struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, "
    "formatted_chars: bigint, n_windows: bigint>"
)
_ROWS_PER_BATCH = 512


def choose_windows(
    token_counts: Sequence[int], start: int, has_system: bool, budget: int, history: int
) -> Iterator[tuple[list[int], range]]:
    """Split the turns from ``start`` into windows, yielding the context and new turn indices of each.

    The context is the system turn (turn 0) plus up to ``history`` preceding turns, provided those fit
    alongside the first new turn and use at most half the budget. The window is then filled with as many
    new turns as fit, and always at least one.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        pinned = [0] if has_system and start else []
        available = budget - prefix_sums[len(pinned)]
        history_start = max(start - history, len(pinned))
        while history_start < start and prefix_sums[start] - prefix_sums[
            history_start
        ] > min(available - token_counts[start], budget // 2):
            history_start += 1
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available) - 1,
        )
        yield [*pinned, *range(history_start, start)], range(start, stop)
        start = stop


def _split_into_sections(
    turns: DataFrame, order: list, section_turns: int, history: int
) -> DataFrame:
    """Add ``section``, ``purpose`` and ``is_last``, replicating context turns into later sections."""
    turn_counts = turns.groupBy("key").count().where(F.col("count") > section_turns)
    long_keys, metrics = materialize_with_metrics(
        turn_counts.select("key"), n="count(*)"
    )
    short_df = skew_safe_join(turns, long_keys, "key", "left_anti", metrics["n"])
    short_df = short_df.selectExpr(
        "*", "0L AS section", f"{_OWN} AS purpose", "true AS is_last"
    )
    if not metrics["n"]:
        return short_df
    numbered_df = add_large_group_positions(
        skew_safe_join(turns, long_keys, "key", "left_semi", metrics["n"]),
        ["key"],
        order,
        metrics["n"],
    )
    is_system = "position = 1 AND role = 'system'"
    own_section = f"(position - 1) DIV {section_turns}"
    last_section = f"(if({is_system}, group_rows, least(position + {history}, group_rows)) - 1) DIV {section_turns}"
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(sequence({own_section}, {last_section})) AS section"
    )
    purpose = f"CASE WHEN section = {own_section} THEN {_OWN} WHEN {is_system} THEN {_SYSTEM} ELSE {_HISTORY} END"
    is_last = f"section = (group_rows - 1) DIV {section_turns} AS is_last"
    return short_df.unionByName(
        exploded_df.selectExpr(
            "* EXCEPT (position, group_rows)", f"{purpose} AS purpose", is_last
        )
    )


def _map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[dict]], Iterable],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over each group of consecutive rows with equal ``keys``, streamed as dicts."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        )
        results = (result for _, group in groups for result in func(group))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.mapInArrow(map_partition, schema)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 2,
    model_path: str | None = None,
    section_turns: int = 256,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into windows of whole turns; see ``choose_windows``.

    Each window has ``conv_id``; ``first_turn`` and ``n_turns``, the 0-based offset and count of its new
    turns; ``n_repeated``, the number of context turns before them; ``is_last``; the formatted ``text``;
    ``n_tokens``; and ``loss_spans``, the code point ranges of its new assistant texts. Context turns are
    always masked from the loss. Turns are tokenized individually, including delimiters, with the
    SentencePiece model at ``model_path``. Turns are never truncated: an oversized turn gets its own
    window, whose ``n_tokens`` exceeds the budget.

    A new window also starts every ``section_turns`` turns, so very long conversations can be split across
    tasks. Null roles and texts are treated as empty, null ``turn`` values sort last, and ties are broken
    by role and text. Duplicate rows are separate turns. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces no windows.
    """
    if budget < 1 or history < 0 or section_turns < 1:
        raise ValueError(
            "budget and section_turns must be positive, and history not negative"
        )
    tokenizer = turns.sparkSession.sparkContext.broadcast(load_processor(model_path))

    def format_section(section: Iterable[dict]) -> Iterator[tuple]:
        rows = list(section)
        first_row = rows[0]
        n_context = sum(row["purpose"] != _OWN for row in rows)
        rendered_turns = [
            chat_template.render_turn(row["role"], row["text"]) for row in rows
        ]
        token_counts = [
            len(tokenizer.value.encode("".join(parts))) for parts in rendered_turns
        ]
        has_system = first_row["purpose"] == _SYSTEM or (
            first_row["section"] == 0 and first_row["role"] == "system"
        )
        # Reserve one token of the budget for the BOS token.
        for context_turns, new_turns in choose_windows(
            token_counts, n_context, has_system, budget - 1, history
        ):
            text, loss_spans = chat_template.BOS_TOKEN, []
            for i in [*context_turns, *new_turns]:
                opening, body, closing = rendered_turns[i]
                if i in new_turns and rows[i]["role"] == "assistant":
                    loss_spans.append(
                        (len(text) + len(opening), len(text) + len(opening) + len(body))
                    )
                text += opening + body + closing
            first_turn = (
                first_row["section"] * section_turns + new_turns.start - n_context
            )
            n_tokens = 1 + sum(token_counts[i] for i in [*context_turns, *new_turns])
            is_last = first_row["is_last"] and new_turns.stop == len(rows)
            yield first_row["conv_id"], first_turn, len(new_turns), len(
                context_turns
            ), is_last, text, loss_spans, n_tokens

    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.expr("coalesce(string(conv_id), '') AS key"),
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    order = [F.asc_nulls_last("turn"), "role", "text"]
    sections_df = _split_into_sections(
        normalized_df, order, section_turns, history
    ).drop("key")
    keys = ["conv_id", "section"]
    sorted_df = sections_df.repartition(*keys).sortWithinPartitions(
        *keys, "purpose", *order
    )
    return _map_sorted_groups(sorted_df, keys, format_section, _WINDOW_SCHEMA)


def _compute_digests(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in list(chat_template.parse_turns(window["text"]))[
            window["n_repeated"] :
        ]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(window["text"])
        n_windows = n_windows + 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _digest_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    """Replace the windows with their digests if they form a complete, ordered conversation in one batch."""
    batch = list(islice(windows, _ROWS_PER_BATCH))
    expected_starts = accumulate((window["n_turns"] for window in batch), initial=0)
    if batch[-1]["is_last"] and all(
        window["first_turn"] == start for window, start in zip(batch, expected_starts)
    ):
        batch = [{"conv_id": batch[0]["conv_id"], "digests": _compute_digests(batch)}]
    return chain(batch, windows)


def _digest_remaining_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
    first_row = next(rows)
    precomputed = first_row["digests"]
    yield first_row["conv_id"], (
        tuple(precomputed.values())
        if precomputed
        else _compute_digests(chain([first_row], rows))
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Re-parse formatted windows and compute per-conversation digests of what a trainer would see.

    ``turns_sha256`` hashes each turn once as role, newline, text, newline. ``loss_sha256`` hashes the
    unescaped text of the loss spans. Short, contiguous conversations are hashed before the shuffle.
    Partial digests cannot be merged, so each remaining conversation streams through one task in batches.
    """
    projected_df = windows.select(*StructType.fromDDL(_WINDOW_SCHEMA).names)
    preaggregated_df = _map_sorted_groups(
        projected_df,
        ["conv_id"],
        _digest_complete_conversations,
        f"{_WINDOW_SCHEMA}, {_DIGEST_SCHEMA}",
    )
    sorted_df = preaggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    digests_df = _map_sorted_groups(
        sorted_df,
        ["conv_id"],
        _digest_remaining_conversations,
        f"conv_id bigint, {_DIGEST_SCHEMA}",
    )
    return digests_df.select("conv_id", "digests.*")
