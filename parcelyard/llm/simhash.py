"""Spark expressions for SimHash fingerprints of word windows and their multi-index hashing keys.

Each fingerprint bit is the majority vote of that bit across the word hashes (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). Word hashes are XORed with a mask that changes
every eight positions. Without it, a few repeats of "the" would dominate a fingerprint and cause many
false matches. With it, inserting a word still changes the mask of only one in eight shifted words.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from itertools import batched, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    flatten,
    lit,
    shiftleft,
    shiftright,
    transform,
)

MAX_WINDOW_WIDTH = 63
_VALUES_PER_METHOD = 32
_BLOCKS, _BLOCK_BITS = 4, 16

MASKS = [
    int.from_bytes(sha256(bytes([pos // 8])).digest()[:8], signed=True)
    for pos in range(MAX_WINDOW_WIDTH)
]


def with_fingerprint(df: DataFrame, window_col: str) -> DataFrame:
    """Replace ``window_col``, an odd-length array of at most 63 word hashes, with ``fingerprint``.

    All 64 bits are counted in parallel by a tree of full adders, each reducing three operands to a
    sum and a carry of twice the weight. The single carry of weight 32 is the majority. Unlike a
    higher-order function, this compiles to straight-line code.
    """
    other_cols = [name for name in df.columns if name != window_col]
    aliases, layer = (f"bits_{i}" for i in count()), {}
    for mask_batch in batched(enumerate(MASKS), _VALUES_PER_METHOD):
        # Pad shorter windows with equal numbers of all-zero and all-one votes to preserve the majority.
        votes = {
            next(
                aliases
            ): f"coalesce(get({window_col}, {pos}), {mask ^ -(pos % 2)}L) ^ {mask}L"
            for pos, mask in mask_batch
        }
        df = _split_codegen_method(
            df.selectExpr("*", *(f"{vote} AS {name}" for name, vote in votes.items()))
        )
        layer |= {name: (1, name) for name in votes}
    while True:
        df = df.selectExpr(
            *other_cols, *(f"{expr} AS {name}" for name, (_, expr) in layer.items())
        )
        if _VALUES_PER_METHOD < len(layer) < MAX_WINDOW_WIDTH:
            df = _split_codegen_method(df)
        cols_by_weight = defaultdict(list)
        for name, (weight, _) in layer.items():
            cols_by_weight[weight].append(name)
        if majority := cols_by_weight.get((MAX_WINDOW_WIDTH + 1) // 2):
            return df.select(*other_cols, col(majority[0]).alias("fingerprint"))
        layer = {}
        for weight, operands in cols_by_weight.items():
            for group in batched(operands, 3):
                if len(group) < 3:
                    layer |= {name: (weight, name) for name in group}
                    continue
                a, b, c = group
                layer[next(aliases)] = (weight, f"({a} ^ {b}) ^ {c}")
                layer[next(aliases)] = (
                    2 * weight,
                    f"({a} & {b}) | ({c} & ({a} | {b}))",
                )


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Force a new codegen method with a no-op generator, as the JIT skips methods over 8,000 bytes."""
    return df.select("*", explode(lit([True])).alias("once")).drop("once")


def block_keys(fingerprint: Column, width: Column) -> Column:
    """Return one key per fingerprint block, encoding its bits, its position and the window width."""
    blocks = (
        shiftleft(width.cast("bigint") * _BLOCKS + block, _BLOCK_BITS).bitwiseOR(
            shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(
                (1 << _BLOCK_BITS) - 1
            )
        )
        for block in range(_BLOCKS)
    )
    return array(*blocks)


def nearby_block_keys(fingerprint: Column, width: Column, radius: int) -> Column:
    """Return probe keys matching at least one of the :func:`block_keys` of any fingerprint within the Hamming radius.

    If at most r bits differ, one of the four blocks differs in at most r // 4 bits (Norouzi, Punjani
    and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    keys = block_keys(fingerprint, width)
    return flatten(
        transform(
            keys,
            lambda key: transform(lit(flip_masks), lambda mask: key.bitwiseXOR(mask)),
        )
    )
