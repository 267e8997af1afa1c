"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = (
    "bare best block bucket claim digest document held_out ids kept label lane node position "
    "length rank root row_key row_no run score sketch spans start tail text_hash _salt a.b"
).split()


def prose(num_words, seed, syllables="ka lo mi ne ru ta shi vo pe du"):
    """Generate punctuated text of random pseudo-words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", ",", "."])
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One two  THREE\nfour."),
    (4, "One two  THREE\nfour."),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-5, "Ünï cödé İΣ 東京 😀 é   x\u0085 \x00\x1c <|endoftext|> it's 12,5"),
    (2**62, "word"),
    (7, prose(30_000, seed=7)),
    (8, "a" * 20_000),
    (9, "... 123 !!!"),
]


def documents(spark, rows, *extra_columns, partitions=3):
    """Create a DataFrame of ``doc_id``, ``text``, ``extra_columns`` and the ``CLASHING_NAMES``."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "toxic": pa.int32(),
    }
    names = ["doc_id", "text", *extra_columns]
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(names)
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def counted(df, *columns):
    """Collect the given columns into a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
