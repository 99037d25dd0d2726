"""Language identification by compression.

Each language is a zstandard raw-content dictionary of sample passages. A text is encoded once with
each dictionary, in blocks, and belongs to the language whose total is smallest. When the runner-up is
nearly as small, the verdict is not trusted and the text is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import annotated, chosen

BLOCK_BYTES = 4096
#: Letters count, not layout: A-Z in lower case, other ASCII than letters as blanks.
LETTERS_ONLY = bytes(c + 32 if 65 <= c < 91 else c if c > 127 or 97 <= c < 123 else 32 for c in range(256))
UNKNOWN = "und"
COLUMNS = "lang_pred string, score double, accepted boolean"


class Settings(NamedTuple):
    """passages of passage_chars characters are sampled for each language; level: of zstandard.

    A verdict is accepted when the best total is smaller than the second by min_margin of the second.
    """

    passages: int = 160
    passage_chars: int = 600
    level: int = 6
    min_margin: float = 0.01


def sample_dictionaries(docs: DataFrame, text: str, lang: str, key: str, train: Column, settings: Settings = Settings()) -> dict[str, bytes]:
    """A dictionary of passages for each language among the rows that train selects.

    The sample is bounded: at most twice settings.passages passages a language reach the driver, chosen by
    a hash of the key, one from each chosen text. Rows without text or language teach nothing.
    """
    rows = docs.where(train & F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(lang)).count().collect()}
    if not counts:
        return {}
    chance = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.5 * settings.passages / n))))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("passage")), F.lit(1 << 30))
    room = F.greatest(F.lit(1), F.length(text) - settings.passage_chars + 1)
    passage = F.substring(F.col(text), (1 + F.pmod(F.xxhash64(F.col(key), F.lit("start")), room)).cast("int"), F.lit(settings.passage_chars))
    chosen = rows.where(draw < chance[F.col(lang)] * (1 << 30)).select(F.col(lang).alias("lang"), draw.alias("draw"), passage.alias("passage"))
    found: dict[str, list[str]] = {k: [] for k in counts}
    for row in chosen.orderBy("draw", "passage").limit(2 * settings.passages * len(counts)).collect():
        found[row.lang].append(row.passage)
    return {k: letters("\n".join(v[: settings.passages])) for k, v in sorted(found.items()) if any(v)}


def letters(text: str) -> bytes:
    """The letters of a text in lower case, with one blank between words."""
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())


class Classifier:
    """Compares the encoded sizes of texts under each dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], settings: Settings):
        self.names, self.settings, self.coders = list(dictionaries), settings, []
        for content in dictionaries.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=settings.level)
            self.coders.append(zstandard.ZstdCompressor(level=settings.level, dict_data=data, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(coder.compress(b)) for b in blocks) for coder in self.coders]

    def verdict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the margin is wide enough."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = np.array(self.sizes(text), float)
        best = int(sizes.argmin())
        score = float(1 / np.exp2((sizes.min() - sizes) * 0.5).sum())
        second = np.delete(sizes, best).min(initial=np.inf)
        return self.names[best], score, bool(np.isinf(second) or second - sizes[best] >= self.settings.min_margin * second)


def verdicts(dictionaries: dict[str, bytes], settings: Settings):
    """A function from the texts of a slice to their languages, scores and acceptances."""
    made: list[Classifier] = []

    def compute(texts: pa.Array) -> list:
        made or made.append(Classifier(dictionaries, settings))
        return list(zip(*map(made[0].verdict, texts.to_pylist()), strict=True)) or [[], [], []]

    return compute


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", keep: list[str] | None = None, settings: Settings = Settings()) -> DataFrame:
    """Add lang_pred, score and accepted to each row, judging the whole text.

    A text that is null, or has no letter, is `und` with score 0 and is not accepted. Among equally small
    totals the first language by name wins and the verdict is rejected. Repeated rows stay repeated.
    """
    return annotated(docs, text, COLUMNS, verdicts(dictionaries, settings), keep)


def only_accepted(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """The rows whose language is told with a wide enough margin."""
    judge = verdicts(dictionaries, settings)
    return chosen(docs, text, lambda texts: judge(texts)[2])
