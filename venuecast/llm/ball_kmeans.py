"""Short codes for vectors: product codebooks fitted by ball k-means.

A vector is cut into parts, and each part is written as the number of the
nearest entry in its position's codebook. The codebooks are fitted to all rows
by k-means on whole numbers, so that the result is the same however the rows
are split.

Each part starts from the entry that it had in the last round. The parts of an
entry form a ball around it. Only entries whose half distance lies within the
ball's radius are neighbours; a part nearer to its entry than half way to the
closest neighbour lies in the stable core and needs no other distance; a part
further out lies in a ring and is compared only with the neighbours that its
ring can reach.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import whole_vectors
from venuecast.llm.vectors import is_usable
from venuecast.operators.joins import join_lookup
from venuecast.sources.tables import materialize, read_table, remove_path, scratch_path

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6


def nearest_entries(parts: np.ndarray, entries: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (equal distances: the first) and the
    squared distance to it; whole numbers throughout.

    ``homes``: an entry for each part to start from. Any will do; the nearer it
    is, the fewer distances are needed."""
    distance = lambda a, b: ((a - b) ** 2).sum(axis=-1)
    between = distance(entries[:, None], entries[None])
    np.fill_diagonal(between, -1)
    # An entry's neighbours by distance, without itself.
    neighbours = np.argsort(between, axis=1, kind="stable")[:, 1:]
    between = np.take_along_axis(between, neighbours, axis=1)
    best, nearest = distance(parts, entries[homes]), homes.copy()
    # A neighbour more than twice as far from home as the part can't be nearer.
    reach = 4 * best
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, homes, reach)
    for ring in range(neighbours.shape[1]):
        balls = between[:, ring] <= radius
        if not balls.any():
            break
        some = np.flatnonzero(balls[homes] & (between[homes, ring] <= reach))
        other = neighbours[homes[some], ring]
        found = distance(parts[some], entries[other])
        better = (found < best[some]) | ((found == best[some]) & (other < nearest[some]))
        best[some[better]], nearest[some[better]] = found[better], other[better]
    return nearest, best


def encode_vectors(frame: DataFrame, codebooks: np.ndarray, codes: str | None = None) -> DataFrame:
    """``frame`` with ``code`` (one byte per part) and ``error`` (squared
    distances to the entries, summed over the parts), and one row per task that
    has only ``sums``: counts and component sums of each entry's parts.

    ``frame`` has whole vectors in the column ``whole``; ``codes`` names the
    column of earlier codes, where there are any."""
    n_parts, n_entries, width = codebooks.shape
    kept = [c for c in frame.columns if c not in ("code", "error", "sums")]
    new = {"code": "binary", "error": "long", "sums": "array<long>"}
    schema = frame.select(*kept, *[F.lit(None).cast(kind).alias(c) for c, kind in new.items()]).schema
    frame_columns = frame.columns
    at, before = frame_columns.index("whole"), frame_columns.index(codes) if codes else None

    def encode(batches):
        counts, sums = np.zeros((n_parts, n_entries), np.int64), np.zeros(codebooks.shape, np.int64)
        empty = None
        for batch in batches:
            n = batch.num_rows
            vectors = whole_vectors(batch.column(at), 1, n_parts * width).reshape(n, n_parts, width)
            homes = np.zeros((n, n_parts), np.uint8)
            if before is not None:
                homes = np.frombuffer(b"".join(batch.column(before).to_pylist()), np.uint8).reshape(n, n_parts)
            found, error = np.zeros((n, n_parts), np.uint8), np.zeros(n, np.int64)
            for p in range(n_parts):
                part = np.ascontiguousarray(vectors[:, p])
                nearest, distance = nearest_entries(part, codebooks[p], homes[:, p].astype(np.int64))
                found[:, p] = nearest
                error += distance
                counts[p] += np.bincount(nearest, minlength=n_entries)
                order = np.argsort(nearest, kind="stable")
                used, first = np.unique(nearest[order], return_index=True)
                sums[p, used] += np.add.reduceat(part[order], first, axis=0) if n else 0
            columns = [batch.column(frame_columns.index(c)) for c in kept]
            empty = [pa.nulls(1, c.type) for c in columns]
            code = pa.array([row.tobytes() for row in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, code, pa.array(error), pa.nulls(n, pa.list_(pa.int64()))], names=schema.names)
        if empty:
            total = np.concatenate([counts.ravel(), sums.ravel()])
            yield pa.RecordBatch.from_arrays([*empty, pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.array([total])],
                                             names=schema.names)

    return frame.mapInArrow(encode, schema)


def _moved(encoded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the floor of its parts' mean; unused ones stay."""
    rows = (encoded.where("sums is not null").select(F.posexplode("sums").alias("at", "n"))
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (1 + codebooks.shape[2]), np.int64)
    for r in rows:
        total[r["at"]] = r["n"]
    counts, sums = np.split(total, [codebooks.shape[0] * codebooks.shape[1]])
    counts = counts.reshape(*codebooks.shape[:2], 1)
    return np.where(counts > 0, sums.reshape(codebooks.shape) // np.maximum(counts, 1), codebooks)


def fit_codes(frame: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
              entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codebooks (part, entry, component) fitted to all rows, and every row with
    its ``code`` and ``error`` in place of the vector.

    Components count as ``floor(scale * component)``, held within 2**26. Vectors
    are padded with zeros to a common length that the parts divide. Rows whose
    vector is null or has a null or non-finite component are left out. The first
    entries are the parts of the rows with the smallest keys (null first; equal
    ones in the order of their vectors); with fewer rows there are fewer
    entries. An unused entry stays where it is. Repeated rows count as often as
    they occur. Columns named whole, code, error or sums are replaced. An empty
    table gives an empty result and no entries.
    """
    spark = frame.sparkSession
    number = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(1 << 26)), F.lit(-(1 << 26))).cast("int")
    others = [c for c in frame.columns if c not in (vector, "whole", "code", "error", "sums")]
    path = scratch_path(spark, "whole-vectors")
    rows = materialize(frame.where(is_usable(vector)).select(*others, F.transform(vector, number).alias("whole")), path)
    width = -(-(rows.agg(F.max(F.size("whole"))).first()[0] or 0) // parts)
    first = rows.orderBy(F.asc_nulls_first(key), "whole").limit(entries).select("whole").collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for k, row in enumerate(first):
        start[k, :len(row["whole"])] = row["whole"]
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    codes = None
    for done in range(rounds + 1):
        written = scratch_path(spark, "coded-vectors")
        encoded = materialize(encode_vectors(rows, codebooks, codes), written)
        remove_path(spark, path)
        path, rows, codes = written, encoded.where("code is not null").drop("error", "sums"), "code"
        if done < rounds and len(first):
            codebooks = _moved(encoded, codebooks)
    return encoded.where("code is not null").drop("whole", "sums"), codebooks


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, with the errors of its label's rows."""
    coded, codebooks = fit_codes(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return join_lookup(coded, by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
