"""Segment words into subword pieces with a lattice and Viterbi decoding, in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.piece_model import PieceModel


def _viterbi_sql(model: PieceModel) -> str:
    """Build SQL for the piece ids on the lowest-cost path through ``edges``, sorted by end and size.

    The accumulator holds the ``best`` path so far to the current position and the finalised
    (``settled``) paths to the preceding few, most recent first. The first edge ending at a position is
    its single character, which initialises the best path; longer edges may then improve on it.
    ``concat`` on arrays is avoided because it is slow inside a lambda.
    """
    prefix_path = "state.settled[e.size - 1]"
    if model.is_bpe:
        # Merge lists end in a max-value sentinel, so an additional merge always compares as smaller.
        initial_cost = f"array({2**63 - 1}L)"
        char_cost = "state.best.cost"
        piece_cost = f"sort_array(flatten(array({prefix_path}.cost, e.cost)))"
    else:
        initial_cost = "0D"
        char_cost = "state.best.cost + e.cost"
        piece_cost = f"{prefix_path}.cost + e.cost"
    recent_paths = f"if(e.stop > {model.longest}, slice(state.settled, 1, {model.longest}), state.settled)"
    empty_path = (
        f"named_struct('cost', {initial_cost}, 'ids', cast(array() AS array<int>))"
    )
    char_path = (
        f"named_struct('cost', {char_cost}, 'ids', array_append(state.best.ids, e.id))"
    )
    piece_path = f"named_struct('cost', {piece_cost}, 'ids', array_append({prefix_path}.ids, e.id))"
    return f"""aggregate(
        edges,
        named_struct('best', {empty_path}, 'settled', array_repeat({empty_path}, 0)),
        (state, e) -> if(
            e.size = 1,
            named_struct('best', {char_path}, 'settled', array_prepend({recent_paths}, state.best)),
            named_struct('best', least(state.best, {piece_path}), 'settled', state.settled)),
        state -> state.best.ids)"""


def segment_words(
    words: DataFrame,
    model: PieceModel,
    keys: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add piece ``ids`` to a DataFrame of non-empty words, with one row per ``keys`` and ``word``.

    Every substring up to the maximum piece length is joined to the vocabulary, which is bounded by the
    model size and broadcast. The matches form the edges of the word's lattice. An out-of-vocabulary
    character also gets an edge, with the id ``-1 - code point``. ``passthrough_cols`` are preserved in
    the output. Input already partitioned by ``keys`` or by ``word`` is not shuffled.
    """
    pieces = words.sparkSession.createDataFrame(model.pieces)
    substrings = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr("*", f"explode(sequence(1, least(stop, {model.longest}))) AS size")
        .selectExpr("*", "substring(word, stop - size + 1, size) AS piece")
    )
    cost_expr = (
        "transform(cost, merge -> merge + (stop - size))"
        if model.is_bpe
        else f"coalesce(cost, {model.unknown_cost!r}D)"
    )
    edges = (
        substrings.join(F.broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR size = 1")
        .selectExpr(
            *keys,
            "word",
            "stop",
            "size",
            "coalesce(id, -1 - ascii(piece)) AS id",
            "cost",
            *(f"if(stop = 1, {name}, NULL) AS {name}" for name in passthrough_cols),
        )
    )
    lattices = edges.groupBy(*keys, "word").agg(
        F.expr(
            f"sort_array(collect_list(struct(stop, size, id, {cost_expr} AS cost))) AS edges"
        ),
        *(F.expr(f"any_value({name}, true) AS {name}") for name in passthrough_cols),
    )
    return lattices.selectExpr(
        *keys, "word", *passthrough_cols, f"{_viterbi_sql(model)} AS ids"
    )
