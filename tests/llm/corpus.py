"""Small synthetic text corpora for tests."""

import os
import random

import pyarrow.parquet as pq

from tests.helpers import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Two words",
    "It's 3.14, isn't it?!  They'd SAY so.\r\n\r\nSame line\nSame line\n",
    "Ünïcödé İstanbul ΟΔΟΣ Straße é K ǅ ﬁ",
    "non breaking spaces\u0085and\x1cseparators​﻿",
    "日本語のテキスト、そして 😀👩‍👩‍👧 emoji",
    "a J\u030c b j\u030c\nA\u030a It'S,. x,'s",
    "nul\x00and \x01 control\x01 \x7f",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> <|endoftext",
    " ́leading mark",
]


def generate_text(seed, n_words=60):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve wi zo".split()
    words = []
    for position in range(1, n_words + 1):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else pseudo_word
        )
        words.append(word + ("." if position % 12 == 0 or position == n_words else ""))
    return " ".join(words)


def make_edge_case_rows(long_text_words=30_000):
    """Build rows with edge-case and long texts, a duplicate row, and reused, null and negative IDs."""
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text("long", long_text_words)])]
    rows += [
        (50, generate_text(50)),
        (50, generate_text(50)),
        (51, generate_text(51)),
        (51, generate_text(52)),
    ]
    return [*rows, (None, generate_text(53)), (None, None), (-7, generate_text(54))]


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return table(spark, rows, schema).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in [*names, "a.b"]))


def read_sample_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
