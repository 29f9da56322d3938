"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths. An island-model genetic algorithm, with one task per island
and ring migration, searches for a bin packing of that histogram. Each piece is then ranked within its
length and joined to its slot, so the corpus is packed globally, without shard boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from paysift.llm import packing_search as search
from paysift.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    positions_within_groups,
    split_text_batches,
    whole_text,
)
from paysift.llm.tokens import TextEncoder, make_encoder_factory
from paysift.operators.lookups import checkpoint, prepare_lookup
from paysift.sources.tables import create_local_dataframe

SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_POPULATION_SCHEMA = "island int, n_bins long, packing string"
_SLOT_SCHEMA = "length long, first_rank long, n_slots long, copies long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class IslandSearchConfig:
    """Island-model search settings. After each epoch, an island's best packing migrates to the next island."""

    count: int = 4
    population: int = 8
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def tokenise_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    Only a document's first piece may be shorter than ``capacity``. Null or empty text yields just ``end_id``.
    Duplicate rows and rows with a null ``doc_id`` each produce their own pieces. Other columns are ignored.
    """
    tokenise_batches = partial(
        _tokenise_and_split,
        encoder=make_encoder_factory(docs_df.sparkSession, tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )
    return docs_df.select(
        col("doc_id").cast("long"), whole_text().alias("text")
    ).mapInArrow(tokenise_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: IslandSearchConfig = IslandSearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. The result never uses more
    sequences than best-fit decreasing. Pieces of equal length are assigned to slots deterministically,
    duplicate rows each get their own slot, and empty input gives empty output. Other columns are preserved,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is
    null or outside the range 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    # Salt the key so that each length is spread across all tasks, however skewed the lengths are.
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    row_struct = struct(
        *(
            pieces_df[f"`{name}`"]
            for name in pieces_df.columns
            if name not in ("sequence_id", "offset")
        )
    )
    salted_df = checkpoint(
        pieces_df.select(
            row_struct.alias("row"), col("length").cast("long"), salt.alias("salt")
        )
    )
    counts_df = checkpoint(salted_df.groupBy("length", "salt").count())
    length_counts = Counter(
        dict(counts_df.groupBy("length").agg(F.sum("count")).take(capacity + 1))
    )
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")

    slots_df = prepare_lookup(
        create_local_dataframe(
            spark,
            _iter_slots(search_packing(spark, length_counts, capacity, config)),
            _SLOT_SCHEMA,
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_in_salt = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    slot_index = col("before") + col("in_salt") - col("first_rank")
    return (
        salted_df.withColumn("in_salt", rank_in_salt)
        .join(
            prepare_lookup(
                counts_df.select("length", "salt", rank_offset.alias("before"))
            ),
            ["length", "salt"],
        )
        .join(slots_df, "length")
        .filter((slot_index >= 0) & (slot_index < col("n_slots")))
        .select(
            "row.*",
            (
                col("first_sequence") + call_function("div", slot_index, col("copies"))
            ).alias("sequence_id"),
            (col("first_offset") + slot_index % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    Sequences are not padded. Each group's token count is bounded by the capacity, regardless of document skew.
    Empty input gives no sequences.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def search_packing(
    spark: SparkSession,
    length_counts: Counter[int],
    capacity: int,
    config: IslandSearchConfig,
) -> search.Packing:
    """Run the island-model search on a histogram of piece lengths and return the best packing found."""
    if not length_counts:
        return Counter()
    populations = spark.range(config.count).select(
        col("id").cast("int").alias("island"), lit(None).cast("string").alias("packing")
    )
    for epoch in range(config.epochs):
        run_epoch = _make_epoch_runner(
            Counter(dict(sorted(length_counts.items()))), capacity, config, epoch
        )
        populations = populations.repartition(config.count, "island").groupBy("island")
        populations = populations.applyInArrow(run_epoch, _POPULATION_SCHEMA)
    return _packing_from_json(
        populations.orderBy("n_bins", "packing").first()["packing"]
    )


def _make_epoch_runner(
    length_counts: Counter[int], capacity: int, config: IslandSearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(table: pa.Table) -> pa.Table:
        island = table["island"][0].as_py()
        rng = Random(f"{config.seed}:{island}:{epoch}")
        population = [
            _packing_from_json(packing)
            for packing in sorted(table["packing"].drop_null().to_pylist())
        ]
        population = population or search.init_population(
            length_counts, capacity, config.population, rng
        )
        is_optimal = min(
            packing.total() for packing in population
        ) == search.lower_bound(length_counts, capacity)
        generations = 0 if is_optimal else config.generations
        population = search.evolve(
            population, capacity, config.population, generations, rng
        )
        target_islands = [island] * len(population) + [(island + 1) % config.count]
        population.append(population[0])
        return pa.table(
            {
                "island": pa.array(target_islands, pa.int32()),
                "n_bins": [packing.total() for packing in population],
                "packing": [
                    json.dumps(sorted(packing.items())) for packing in population
                ],
            }
        )

    return run_epoch


def _packing_from_json(packing_json: str) -> search.Packing:
    return Counter(
        {tuple(pattern): n_bins for pattern, n_bins in json.loads(packing_json)}
    )


def _iter_slots(packing: search.Packing) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_bins in sorted(packing.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            yield length, next_rank[
                length
            ], n_bins * copies, copies, first_sequence, offset
            next_rank[length] += n_bins * copies
            offset += length * copies
        first_sequence += n_bins


def _tokenise_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_index = positions_within_groups(n_pieces)
        piece_ends = (
            doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        )
        piece_lengths = np.minimum(piece_ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(piece_lengths)),
            }
        )
