"""Repair conversations into alternating user/assistant pairs, preceded by at most one system turn.

Each turn is assigned the first matching fault: ``blank`` if it contains only ASCII whitespace, ``duplicate``
if the same role and text appear earlier in the conversation, or ``truncated`` if it does not end in ``.``,
``!`` or ``?``. Blank and duplicate turns must be deleted. :mod:`~paysift.llm.turn_edits` defines the edits and
their costs and finds the minimum-cost repair, breaking ties alphabetically by the one-letter edit codes.

The Python solver receives one small symbol per turn and no text. A conversation too long for a single row is
split into blocks, each summarised by a transfer matrix. The matrices are multiplied up a tree with bounded
fan-in, and the boundary states are propagated back down. This distributes a long conversation across many
tasks while keeping the repair optimal.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    instr,
    left,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_subtract,
    unhex,
    when,
    zip_with,
)

from paysift.llm import turn_edits
from paysift.llm.batches import whole_text
from paysift.llm.turn_edits import (
    DELETE,
    EDIT_COSTS,
    END,
    INITIALS,
    INSERT,
    START,
    TRUNCATED,
    UNUSABLE,
)
from paysift.operators.lookups import (
    checkpoint,
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_metrics,
    size_in_memory,
)
from paysift.operators.running import running_totals

BLOCK_TURNS = 1024
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_BLOCK_KEYS = ["conversation", "block"]
_PARENT_KEYS = ["conversation", "parent"]
_STATE_COLUMNS = ["first_state", "last_state"]
_BLOCK_SCHEMA = "conversation struct<conv_id: bigint>, block int"
_MATRIX_TYPE = "struct<cost: array<bigint>, rank: array<tinyint>>"
_MATRIX_DIM = 4
_MIN_FAN_IN = 8


def repair_conversations(
    turns_df: DataFrame, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return the ordered ``edits`` for each ``conv_id``, with one row per ``block``.

    ``is_whole`` marks conversations that fit in a single block. ``turns_df`` must have ``conv_id``, ``turn``,
    ``role`` and ``text``; other columns are ignored. Each edit contains its one-letter code (``edit``), the
    source turn's ``turn``, ``role``, ``text`` and ``fault``, and the ``new_role``. Inserted turns have empty text.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is replaced with a
    single space, repeated rows count as duplicates, and rows with a null id form one conversation. Texts are
    compared in full regardless of length. Empty input produces empty output.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be at least 1")
    normalised_df = turns_df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").cast("bigint"),
        *(
            whole_text(coalesce(name, lit(" "))).alias(name)
            for name in ("role", "text")
        ),
    )
    long_ids_df = (
        normalised_df.groupBy("conversation")
        .count()
        .filter(col("count") > block_turns)
        .drop("count")
    )
    long_ids_df, metrics = checkpoint_with_metrics(
        long_ids_df, size=size_in_memory(long_ids_df)
    )
    if not metrics["size"]:
        return _with_edits(_build_single_blocks(normalised_df))
    long_ids_df = apply_join_hint(long_ids_df, metrics["size"])
    single_blocks_df = _build_single_blocks(
        normalised_df.join(long_ids_df, "conversation", "left_anti")
    )
    return _with_edits(
        single_blocks_df.unionByName(
            _split_into_blocks(
                normalised_df.join(long_ids_df, "conversation", "left_semi"),
                block_turns,
            )
        )
    )


def explode_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to one row per turn; ``block`` and ``place`` give the order."""
    turns_df = repairs_df.select(
        "conv_id", "block", posexplode(_exclude_edits(DELETE)).alias("place", "turn")
    )
    return turns_df.select(
        "conv_id", "block", "place", col("turn.new_role").alias("role"), "turn.text"
    )


def build_repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarise :func:`repair_conversations` output with one row per conversation.

    Reports counts of ``gaps`` in the turn numbers, each fault type and ``illegal`` role transitions, followed by
    the repair ``cost``, the concatenated edit codes (``audit``) and ``repaired_sha256`` over the ``role:text``
    lines. A ``conv_id`` in ``expected_df`` that has no turns is reported with zeros, an empty audit and the
    digest of the empty string.
    """
    if expected_df is not None:
        expected_ids_df = expected_df.select(col("conv_id").cast("bigint")).distinct()
        empty_edits = array().cast(repairs_df.schema["edits"].dataType)
        repairs_df = repairs_df.unionByName(
            expected_ids_df.withColumns(
                {"block": lit(-1), "is_whole": lit(True), "edits": empty_edits}
            )
        )
    transcript = array_join(
        transform(
            _exclude_edits(DELETE), lambda e: concat_ws(":", e["new_role"], e["text"])
        ),
        "\n",
    )
    block_lines_df = repairs_df.filter(~col("is_whole")).select(
        "conv_id", "block", transcript.cast("binary").alias("lines")
    )
    digests_df = block_lines_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    digests_df = digests_df.mapInArrow(
        _compute_streaming_digests, "conv_id bigint, digest string"
    )

    single_block_digest = when(
        col("is_whole") & (size("edits") > 0), sha2(transcript, 256)
    )
    sum_columns = [*FAULTS, "cost", "inner_numbers"]
    conversations_df = (
        _summarise_blocks(repairs_df.withColumn("digest", single_block_digest))
        .unionByName(digests_df, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            array_distinct(flatten(collect_list("outer_numbers"))).alias("numbers"),
            sort_array(collect_list(struct("block", "initials", "audit"))).alias(
                "blocks"
            ),
            F.max("digest").alias("digest"),
        )
    )
    turn_span = try_subtract(array_max("numbers"), array_min("numbers"))
    role_initials = array_join("blocks.initials", "")
    n_legal_transitions = regexp_count(role_initials, lit("s(?=u)|u(?=a)|a(?=u)"))
    return conversations_df.select(
        "conv_id",
        when(
            size("numbers") > 0, turn_span - size("numbers") - col("inner_numbers") + 1
        )
        .otherwise(0)
        .alias("gaps"),
        *FAULTS,
        greatest(length(role_initials) - 1 - n_legal_transitions, lit(0))
        .cast("bigint")
        .alias("illegal"),
        "cost",
        array_join("blocks.audit", "").alias("audit"),
        coalesce("digest", sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def _build_single_blocks(turns_df: DataFrame) -> DataFrame:
    blocks_df = _collect_block_turns(
        turns_df.withColumns(
            {"block": lit(0), "came_earlier": lit(False), "is_last": lit(True)}
        )
    )
    return blocks_df.withColumns(
        {"is_whole": lit(True), "first_state": lit(START), "last_state": lit(START)}
    )


def _split_into_blocks(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Split long conversations into blocks and attach each block's boundary states.

    Turns are numbered in ordered ranges. Identical rows are interchangeable, so salting can safely separate them.
    """
    salted_df = turns_df.withColumns({"n": lit(1), "salt": spark_partition_id()})
    numbered_df = running_totals(
        salted_df,
        ["conversation"],
        list(map(col, ["turn", "role", "text", "salt"])),
        ["n"],
    )
    numbered_df = checkpoint(numbered_df.withColumn("digest", unhex(sha2("text", 256))))
    row_number = col("running_n")
    dedup_keys = ["conversation", "role", "digest"]
    duplicates_df = (
        numbered_df.groupBy(*dedup_keys)
        .agg(F.min(row_number).alias("first"), count("*").alias("times"))
        .filter("times > 1")
    )
    flagged_df = numbered_df.join(
        prepare_lookup(duplicates_df), dedup_keys, "left"
    ).withColumns(
        {
            "block": call_function("div", row_number - 1, lit(block_turns)).cast("int"),
            "came_earlier": row_number > coalesce("first", row_number),
            "is_last": row_number == col("total_n"),
        }
    )
    blocks_df, metrics = checkpoint_with_metrics(
        _collect_block_turns(flagged_df), last_block=F.max("block")
    )
    matrices_df = blocks_df.select(
        *_BLOCK_KEYS,
        arrow_udf(_compute_transfer_matrices, _MATRIX_TYPE)("symbols").alias("matrix"),
    )
    states_df = _compute_boundary_states(
        matrices_df, metrics["last_block"], max(block_turns, _MIN_FAN_IN)
    )
    return blocks_df.join(prepare_lookup(states_df), _BLOCK_KEYS).withColumn(
        "is_whole", lit(False)
    )


def _compute_boundary_states(
    matrices_df: DataFrame, last_block: int, fan_in: int
) -> DataFrame:
    """Compute each block's start and end states by recursively merging every ``fan_in`` blocks into a parent."""
    children_df = matrices_df.withColumn(
        "parent", call_function("div", col("block"), lit(fan_in)).cast("int")
    )
    if last_block < fan_in:
        children_df = children_df.withColumns(dict.fromkeys(_STATE_COLUMNS, lit(START)))
    else:
        children_df = checkpoint(children_df)
        parents_df = children_df.groupBy(*_PARENT_KEYS).applyInArrow(
            _multiply_sibling_matrices, f"{_BLOCK_SCHEMA}, matrix {_MATRIX_TYPE}"
        )
        parent_states_df = _compute_boundary_states(
            parents_df, last_block // fan_in, fan_in
        ).withColumnRenamed("block", "parent")
        children_df = children_df.join(prepare_lookup(parent_states_df), _PARENT_KEYS)
    return children_df.groupBy(*_PARENT_KEYS).applyInArrow(
        _resolve_child_states, f"{_BLOCK_SCHEMA}, first_state int, last_state int"
    )


def _collect_block_turns(turns_df: DataFrame) -> DataFrame:
    """Collect each block's sorted ``turns``, ``faults`` and ``symbols``, appending ``END`` to the last block."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1)).alias("ending")
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "text", "came_earlier", "ending"))
    )

    def classify_fault(turn: Column, index: Column) -> Column:
        is_duplicate = turn["came_earlier"] | (
            array_position("said", get("said", index)) <= index
        )
        return (
            when(turn["ending"] == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~turn["ending"].isin(".", "!", "?"), "truncated")
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        role_code = instr(lit(INITIALS), _role_initial(turn))
        return (
            when(fault.isNull(), role_code)
            .when(fault == "truncated", role_code + TRUNCATED)
            .otherwise(UNUSABLE)
        )

    end_marker = array_repeat(lit(END), col("is_last").cast("int"))
    return (
        turns_df.select("*", last_char)
        .groupBy(*_BLOCK_KEYS)
        .agg(sorted_turns.alias("turns"), bool_or("is_last").alias("is_last"))
        .withColumn("said", arrays_zip("turns.role", "turns.text"))
        .withColumn("faults", transform("turns", classify_fault))
        .select(
            *_BLOCK_KEYS,
            "turns",
            "faults",
            concat(zip_with("turns", "faults", encode_turn), end_marker).alias(
                "symbols"
            ),
        )
    )


def _with_edits(blocks_df: DataFrame) -> DataFrame:
    def find_min_cost_steps(
        symbols: pa.Array, first_state: pa.Array, last_state: pa.Array
    ) -> pa.Array:
        return turn_edits.get_min_cost_edits(symbols, first_state, last_state)

    def build_edit(step: Column) -> Column:
        turn = get("turns", step["place"])
        return struct(
            step["edit"].alias("edit"),
            turn["turn"].alias("turn"),
            turn["role"].alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            get("faults", step["place"]).alias("fault"),
            coalesce(step["role"], turn["role"]).alias("new_role"),
        )

    steps = arrow_udf(find_min_cost_steps, turn_edits.STEPS_TYPE)(
        "symbols", "first_state", "last_state"
    )
    edits = transform("steps", build_edit).alias("edits")
    return blocks_df.withColumn("steps", steps).select(
        "conversation.conv_id", "block", "is_whole", edits
    )


def _summarise_blocks(repairs_df: DataFrame) -> DataFrame:
    """Compute per-block statistics for the repair report.

    Only a block's minimum and maximum turn numbers can also appear in other blocks, so the rest are just counted.
    """

    def add_cost(acc: Column, edit: Column) -> Column:
        remains_truncated = edit["fault"].eqNullSafe("truncated") & (
            edit["edit"] != DELETE
        )
        cost_map = map_from_arrays(
            lit(list(EDIT_COSTS)), lit(list(EDIT_COSTS.values()))
        )
        return (
            acc
            + cost_map[edit["edit"]]
            + remains_truncated.cast("int") * turn_edits.TRUNCATION_COST
        )

    boundary_numbers = array_distinct(
        array_compact(array(array_min("numbers"), array_max("numbers")))
    )
    faults = col("edits.fault")
    return (
        repairs_df.withColumn("numbers", array_distinct(array_compact("edits.turn")))
        .withColumn("outer_numbers", boundary_numbers)
        .select(
            "conv_id",
            "block",
            "digest",
            "outer_numbers",
            (size("numbers") - size("outer_numbers")).alias("inner_numbers"),
            *(
                (size(faults) - size(array_remove(faults, name))).alias(name)
                for name in FAULTS
            ),
            aggregate("edits", lit(0), add_cost).alias("cost"),
            array_join(transform(_exclude_edits(INSERT), _role_initial), "").alias(
                "initials"
            ),
            array_join("edits.edit", "").alias("audit"),
        )
    )


def _exclude_edits(edit_code: str) -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != edit_code)


def _role_initial(turn: Column) -> Column:
    initial = left(turn["role"], lit(1))
    return when(initial.isin(*INITIALS), initial).otherwise("?")


def _compute_transfer_matrices(symbols: pa.Array) -> pa.Array:
    return _transfers_to_arrow(turn_edits.solve(symbols).transfers())


def _transfers_to_arrow(transfers: turn_edits.Transfers) -> pa.Array:
    field_arrays = (
        pa.array(list(field.reshape(len(field), -1))) for field in transfers
    )
    return pa.StructArray.from_arrays(list(field_arrays), transfers._fields)


def _chain_blocks(blocks: pa.Table) -> turn_edits.Solution:
    field_arrays = blocks["matrix"].combine_chunks().flatten()
    matrices = (
        field.flatten().to_numpy().reshape(-1, _MATRIX_DIM, _MATRIX_DIM)
        for field in field_arrays
    )
    return turn_edits.combine_blocks(turn_edits.Transfers(*matrices))


def _multiply_sibling_matrices(siblings: pa.Table) -> pa.Table:
    matrix = _transfers_to_arrow(_chain_blocks(siblings.sort_by("block")).transfers())
    return (
        siblings.select(_PARENT_KEYS)
        .slice(0, 1)
        .rename_columns(_BLOCK_KEYS)
        .append_column("matrix", matrix)
    )


def _resolve_child_states(siblings: pa.Table) -> pa.Table:
    """Derive each block's boundary states from its parent's, which are repeated on every input row."""
    blocks = siblings.sort_by("block")
    first_states, last_states = _chain_blocks(blocks).unroll(
        *(blocks[column].to_numpy()[:1] for column in _STATE_COLUMNS)
    )
    return (
        blocks.select(_BLOCK_KEYS)
        .append_column("first_state", [first_states])
        .append_column("last_state", [last_states])
    )


def _compute_streaming_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each long conversation by streaming its blocks in order, since partial SHA-256 digests cannot be merged."""
    blocks = (
        (conv_id.as_py(), lines.as_buffer())
        for batch in batches
        for conv_id, lines in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_blocks in groupby(blocks, itemgetter(0)):
        digest, separator = hashlib.sha256(), b""
        for lines in filter(len, map(itemgetter(1), conv_blocks)):
            digest.update(separator)
            digest.update(lines)
            separator = b"\n"
        yield pa.record_batch(
            {"conv_id": pa.array([conv_id], pa.int64()), "digest": [digest.hexdigest()]}
        )
