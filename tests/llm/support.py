"""Small test corpora and plain Python reference implementations of the operators. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support.tables import make_df

# Texts that have tripped up tokenizers and matchers before.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces,\ttabs\r\nand\x0b\x0cmore \n\n ",
    " " * 53 + "x" + " " * 17,
    "it's they'll 'd don't\n's",
    "naïve café \u00a0 no-break\u2028 \u3000 wide\x85 \x1c end",
    "日本語のテキスト、한국어 и русский 😀😀 𝔘𝔫𝔦 \U000f0000",
    "nul\0inside \ufeff \ufffd ▁marker",
    "<|endoftext|> <s> x<|endoftext|>y <0x41>",
    "12345 678.90 !!! ???",
    "a" * 700 + "=" * 333 + "ab" * 200,
]

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar".split()
_CONFLICTING_COLUMNS = "key node size number piece ids spans blob rules kept score task host group rank count _salt sequence_id"


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS.split(), lit("extra")))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    ).coalesce(3)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_component_labels(keys: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest key in its connected component."""
    labels = np.array(keys)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=labels.max(initial=0)
        )
        new_labels = np.minimum(new_labels, labels)
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
