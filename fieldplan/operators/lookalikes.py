"""Accounts whose purchases are most alike, found through hashing.

Comparing every two accounts grows with their square.  Instead, random planes
through the origin give each purchase profile a code: one bit per plane, telling
on which side it lies.  Profiles that point the same way share long beginnings of
their codes.  Accounts sorted by code are cut into blocks of a fixed size, and
only within a block is everyone compared with everyone.  Several independent
codes find the neighbours that one of them cuts apart.

Codes end in bits of the account's hash, so that a profile which very many
accounts share is spread over blocks like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldplan.session import stored

NEIGHBOURS = 10
#: Accounts that are compared with each other, independent codes, and planes of each code.
BLOCK, CODES, PLANES = 1_024, 12, 20


def profiles(averages: DataFrame) -> DataFrame:
    """``account_id, lines, amounts``: average monthly sales by line, accounts without any left out."""
    line = F.to_json(F.array("category", "species"))
    bought = averages.filter("avg_sales != 0").groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(line.alias("line"), "avg_sales"))).alias("p"))
    return bought.select("account_id", F.col("p.line").alias("lines"), F.col("p.avg_sales").alias("amounts"))


def directions(lines: pd.Series, amounts: pd.Series) -> np.ndarray:
    """Profiles as rows of length 1 over all lines that occur in them."""
    counts = lines.map(len).to_numpy()
    _, column = np.unique(np.concatenate(lines.to_numpy()), return_inverse=True)
    matrix = np.zeros((len(lines), column.max() + 1))
    matrix[np.repeat(np.arange(len(lines)), counts), column] = np.concatenate(amounts.to_numpy())
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def codes(found: DataFrame, n_codes: int) -> DataFrame:
    """Each profile once per code: ``number, code`` and the profile."""

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[str, np.ndarray] = {}
        for batch in batches:
            for line in {line for own in batch["lines"] for line in own} - planes.keys():
                planes[line] = np.random.default_rng(zlib.crc32(line.encode())).standard_normal((n_codes, PLANES))
            sums = np.stack([sum(a * planes[line] for line, a in zip(own, amounts)) for own, amounts in zip(batch["lines"], batch["amounts"])])
            bits = (sums > 0) @ (1 << np.arange(PLANES)[::-1])
            for number in range(n_codes):
                yield batch.assign(number=number, code=bits[:, number])

    coded = found.mapInPandas(sides, "account_id long, lines array<string>, amounts array<double>, number int, code long")
    spread = F.pmod(F.xxhash64("account_id"), F.lit(1 << 40))
    return coded.withColumn("code", F.shiftleft("code", 40) + spread)


def lookalike_accounts(averages: DataFrame, neighbours: int = NEIGHBOURS, block: int = BLOCK, n_codes: int = CODES) -> DataFrame:
    """``account_id, lookalike_id, similarity, rank``: the accounts at the smallest angles to each account's profile."""
    found = stored(profiles(averages), "profiles")
    # One code finds all neighbours if everyone fits into a block.
    n = found.count()
    n_codes = 1 if n < 2 * block else n_codes

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("account_id")  # where one code ends and the next begins
        ids, units = rows["account_id"].to_numpy(), directions(rows["lines"], rows["amounts"])
        alike = np.round(np.clip(units @ units.T, -1, 1), 12)
        np.fill_diagonal(alike, -np.inf)
        by_id = np.argsort(ids)
        nearest = by_id[np.argsort(-alike[:, by_id], axis=1, kind="stable")[:, :min(neighbours, len(ids) - 1)]]
        return pd.DataFrame({
            "account_id": np.repeat(ids, nearest.shape[1]), "lookalike_id": ids[nearest].ravel(),
            "similarity": np.take_along_axis(alike, nearest, 1).ravel(),
        })

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) >= 2 * block:
                yield compare(waiting[:block])
                waiting = waiting[block:]
        if waiting is not None and len(waiting) > 1:
            yield compare(waiting)

    # So few partitions that each holds many blocks; an incomplete one could cut neighbours apart.
    sorted_codes = codes(found, n_codes).repartitionByRange(1 + n * n_codes // (32 * block), "number", "code").sortWithinPartitions("number", "code")
    pairs = sorted_codes.select("account_id", "lines", "amounts").mapInPandas(blocks, "account_id long, lookalike_id long, similarity double")
    order = Window.partitionBy("account_id").orderBy(F.col("similarity").desc(), "lookalike_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
