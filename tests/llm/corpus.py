"""Small test corpora. All text is synthetic, generated from syllables."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ko ki ta to mi mu na no ra",
    "bb": "sch ung ein ber lich zu ach ver keit ö",
    "cc": "eau ment qué ois lle tre èr on vi ç",
    "dd": "про сто ни ка ло ве да ть ру ский",
    "ee": "th ing ed ly ou wh er st ble an",
    "ff": "ción ado ll ue ñ os ie ez ga bo",
    "gg": "szcz prz wie ść ów ny cie ła dz ję",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "axes block bounds bucket budget bytes cell component_id containment copies count doc document draw fingerprint "
    "hash ids item label node rank run score segments shard size target threshold turns weight words _key _source "
    "best collapsed documents found group impacts length period position repeats runs start term"
)


def generate_prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words with sentence punctuation."""
    syllables = SYLLABLES[language].split()
    endings = ["", "", "", "", "", "", ",", "."]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns, plus columns with conflicting names."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``item_id`` and ``text``, plus columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that is not already present."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def has_python_step(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
