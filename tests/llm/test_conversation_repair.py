"""Test conversation repair against a reference search over edit sequences. All turns are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from paysift.llm import turn_edits
from paysift.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Build the expected report for (turn, role, text) rows from the first valid repair in (cost, edits) order."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row))
    messages, faults = [row[1:] for row in rows], []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = [
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
        ]
        faults.append(FAULTS[fault_flags.index(True)] if any(fault_flags) else None)

    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, edits, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if (position, initials) in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((position, initials))
        candidates = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            candidates.append((2, "D", 1, []))
        if position < len(rows) and faults[position] in (None, "truncated"):
            penalty = 5 * (faults[position] == "truncated")
            candidates.append((penalty, "K", 1, [messages[position]]))
            candidates += [
                (1 + penalty, "R", 1, [(role, messages[position][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, n_consumed, added_messages in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit,
                    position + n_consumed,
                    (*repaired, *added_messages),
                ),
            )

    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(messages)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        conv_id,
        n_missing_turns,
        *map(faults.count, FAULTS),
        n_invalid_transitions,
        cost,
        edits,
        digest,
    )


def reference_reports(rows: list[tuple], conv_ids=()) -> list[tuple]:
    turns_by_conv = {conv_id: [] for conv_id in conv_ids}
    for conv_id, *turn in rows:
        turns_by_conv.setdefault(conv_id, []).append(turn)
    return [
        reference_report(conv_id, turns) for conv_id, turns in turns_by_conv.items()
    ]


def generate_turns(rng: Random, conv_id: int | None, count: int) -> list[tuple]:
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n",
        "Again.",
        "cut off",
        *(f"Number {i}{'.!? é'[i % 5]}\t" for i in range(count)),
    ]
    turn_numbers = [None, *range(-2, 2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(count)
    ]


def test_repair_matches_reference_for_all_short_sequences(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    sequences = [
        sequence
        for length in range(1, 5)
        for sequence in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, text) in enumerate(sequence)
    ]
    assert_same_rows(
        build_repair_report(
            repair_conversations(create_local_dataframe(spark, rows, SCHEMA))
        ),
        reference_reports(rows),
    )


@pytest.mark.parametrize("block_turns", [3, 1024])
def test_edge_cases_match_reference_regardless_of_block_size(
    spark, block_turns, many_tasks, no_broadcasts
):
    rng = Random(0)
    rows = [
        row
        for conv_id in [None, *range(150)]
        for row in generate_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += (
        generate_turns(rng, -1, 120)
        + [(-2, None, "user", "Same.")] * 40
        + [(-3, 0, "user", "long " * 100_000)]
    )
    rows += [(-4, i, "user", "") for i in range(7)]
    clashing_columns = {
        name: lit("mine") for name in ("block", "conversation", "edits", "count", "n")
    }
    turns_df = (
        create_local_dataframe(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns(clashing_columns)
    )
    expected_ids_df = create_local_dataframe(
        spark, [(0,), (999,), (999,)], "conv_id long"
    )
    assert_same_rows(
        build_repair_report(
            repair_conversations(turns_df, block_turns), expected_ids_df
        ),
        reference_reports(rows, [999]),
    )


def test_multilevel_block_merge_finds_optimal_repair(spark):
    rng = Random(1)
    rows = [
        row
        for count in (2, 8, 9, 63, 64, 65, 130)
        for row in generate_turns(rng, count, count)
    ]
    repairs_df = repair_conversations(
        create_local_dataframe(spark, rows, SCHEMA), block_turns=1
    )
    assert_same_rows(build_repair_report(repairs_df), reference_reports(rows))


def test_repaired_turns_alternate_roles(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And then"),
    ]
    turns_df = create_local_dataframe(
        spark, [(7, i, *message) for i, message in enumerate(messages)], SCHEMA
    )
    expected = [
        (7, 0, 0, "system", "Be brief."),
        (7, 0, 1, "user", "Hi!"),
        (7, 0, 2, "assistant", "Hello."),
    ]
    assert_same_rows(explode_repaired_turns(repair_conversations(turns_df)), expected)


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(
        repair_conversations(create_local_dataframe(spark, [], SCHEMA))
    ).isEmpty()


def test_solver_reuses_rules_across_conversations():
    user, assistant = (turn_edits.INITIALS.index(initial) + 1 for initial in "ua")
    solution = turn_edits.solve(
        pa.array([[*[user, assistant] * (i % 50), turn_edits.END] for i in range(2000)])
    )
    assert (
        len(solution.rules) < 100
        and not solution.transfers().cost[:, turn_edits.START, turn_edits.START].any()
    )
