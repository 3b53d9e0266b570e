"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwork.runtime import create_local_df

LONG_TEXT = " ".join(f"word{i % 9973}" + "\n" * (i % 50 == 49) for i in range(150_000))

# Null ids and texts, blank and very long texts, a duplicate row, and one id with two different texts.
EDGE_CASE_DOCS = [
    (None, "a text without any id"),
    (None, None),
    (-(2**63), ""),
    (9001, None),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "Twice the Very same row\nTwice the Very same row"),
    (9003, "Twice the Very same row\nTwice the Very same row"),
    (9004, "one id, first text"),
    (9004, "one id and ÄNOTHER \N{GRINNING FACE} 우유\x00text"),
    (9005, "x" * 200_000),
    (2**62, LONG_TEXT),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row size copies place hash fingerprint root hits cleaned holder score part parts term weight content "
    "draw origin count host rule verdict digest fit ids said chat n_tokens n_words salt a.b"
).split()


def deterministic_settings(max_examples):
    """Return Hypothesis settings that generate the same examples on every run, regardless of machine load."""
    no_time_limits = {"deadline": None, "suppress_health_check": [HealthCheck.too_slow]}
    return settings(
        max_examples=max_examples, derandomize=True, database=None, **no_time_limits
    )


def documents(spark, records):
    """Create a (doc_id, text) DataFrame, coalesced to three partitions, with all conflicting columns added."""
    return add_conflicting_columns(
        create_local_df(spark, records, "doc_id bigint, text string").coalesce(3)
    )


def add_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("untouched")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def assert_columns_preserved(result_df, input_df):
    """Assert that a filter returned its input columns and left the conflicting columns' values unchanged."""
    assert result_df.columns == input_df.columns
    assert {
        value
        for row in result_df.collect()
        for name, value in row.asDict().items()
        if name in CONFLICTING_COLUMNS
    } == {"untouched"}


def assert_native_plan(df):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_physical_plan(df)
    )


def prose(seed, length, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def brute_force_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component, using all-pairs comparison."""
    roots = {}
    for node in sorted(nodes):
        stack = [] if node in roots else [node]
        while stack:
            roots[current := stack.pop()] = node
            stack += [
                other
                for other in nodes
                if other not in roots and is_linked(current, other)
            ]
            roots.update(dict.fromkeys(stack, node))
    return roots


def reference_hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def generate_clustered_fingerprints():
    """Generate a dense cluster, a long chain of 3-bit steps, pairs at Hamming distance 3 and 4, and singletons."""
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], 3))
    random_values = [rng.getrandbits(64) for _ in range(200)]
    cluster = [flip_random_bits(centre, rng.randint(0, 5)) for _ in range(300)]
    neighbours = [
        flip_random_bits(value, 3 + i % 2)
        for i, value in enumerate(random_values[:100])
    ]
    return sorted(
        {
            to_signed_int64(value)
            for value in [
                0,
                2**64 - 1,
                2**63,
                *chain,
                *random_values,
                *cluster,
                *neighbours,
            ]
        }
    )
