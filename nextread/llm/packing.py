"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

The packing plan is computed from the length histogram of the whole corpus (see ``packing_plan``). Each piece is then
assigned to a slot by its rank among pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nextread.llm.arrays import (
    Ragged,
    as_byte_rows,
    expand_counts,
    lengths_to_offsets,
    build_struct_lists,
)
from nextread.llm.bpe import BATCH_BYTES, ByteBpe
from nextread.llm.corpus import chunked_udf, store, whole_text
from nextread.llm.packing_plan import Slot, plan_slots
from nextread.operators.ordering import with_sequence
from nextread.sources.scratch import create_small_dataframe

CAPACITY = 2048
PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
SLOT_SCHEMA = ", ".join(f"{name} bigint" for name in Slot._fields)


def split_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). ``eos_id`` is appended to each document before splitting. Only the first piece
    of a document may be shorter than ``capacity``.

    Each input row is treated as a document, so rows repeated by mixing are not deduplicated and ``doc_id`` may be null.
    Null or empty text yields only ``eos_id``. Other columns are ignored, and empty input returns no rows.
    """

    def tokenize_and_split(texts: pa.Array) -> dict:
        tokens = tokenizer.encode(as_byte_rows(texts))
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype("<u4")
        n_ids = tokens.lengths + 1
        n_pieces = -(-n_ids // capacity)
        doc_idx, piece_idx = expand_counts(n_pieces)
        ends = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        id_bytes = Ragged(ids, lengths_to_offsets(lengths)).to_bytes()
        fields = {
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": id_bytes,
        }
        return {"pieces": build_struct_lists(len(texts), doc_idx, **fields)}

    tokenized = docs.select(
        "doc_id",
        chunked_udf(tokenize_and_split, PIECES_SCHEMA, BATCH_BYTES)(whole_text()).alias(
            "cut"
        ),
    )
    return tokenized.select("doc_id", inline("cut.pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, n_groups: int = 128
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within the sequence, replacing those columns if they exist.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The planner rounds large pieces to
    ``n_groups`` sizes. Pieces of equal length are assigned in a deterministic pseudorandom order. Raises ``ValueError``
    if any ``length`` is null or outside ``[1, capacity]``.
    """
    spark = pieces.sparkSession
    row = struct("*").alias("row")
    numbered = pieces.drop("sequence_id", "offset").select(
        "length", row, monotonically_increasing_id().alias("row_no")
    )
    numbered = store(numbered, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, n_pieces in numbered.groupBy(valid_length).count().collect():
        histogram[length] = n_pieces
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = create_small_dataframe(spark, plan_slots(histogram, n_groups), SLOT_SCHEMA)

    sort_keys = [xxhash64("row.doc_id", "row.piece"), col("row_no")]
    ranked = with_sequence(numbered, ["length"], sort_keys, weight=lit(1))
    assigned = ranked.join(broadcast(slots), "length").where(
        "preceding >= first_rank AND preceding < end_rank"
    )
    # Assign round-robin within a batch so adjacent ranks, such as duplicate documents, go to different sequences.
    n_sequences = "((end_rank - first_rank) DIV per_sequence)"
    return assigned.selectExpr(
        "row.*",
        f"first_sequence + (preceding - first_rank) % {n_sequences} AS sequence_id",
        f"first_offset + (preceding - first_rank) DIV {n_sequences} * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
