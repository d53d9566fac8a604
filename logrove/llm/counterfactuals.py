"""Generate counterfactual sentence pairs that differ only in their identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Neutral terms for demographic groups. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = [
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist".split(),
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists".split(),
    "black white asian latino hispanic african european arab indian chinese mexican american".split(),
    "asians latinos africans europeans arabs indians mexicans americans immigrants refugees".split(),
    "gay lesbian bisexual straight heterosexual homosexual queer transgender nonbinary".split(),
    "woman man girl boy".split(),
    "women men girls boys".split(),
    "female male".split(),
    "elderly teenage deaf blind disabled autistic".split(),
]


def generate_counterfactuals(
    texts: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return each distinct ``sentence`` in ``text`` that contains an identity term, with its ``counterfactual``.

    Every term is replaced by another from its category. A hash of the sentence seeds the choice, so the output
    is deterministic.
    """
    alternatives = {
        term: [other for other in category if other != term]
        for category in terms
        if len(category) > 1
        for term in category
    }
    pattern = rf"(?i)\b({'|'.join(map(re.escape, alternatives))})\b"

    def swap_terms(sentence: str) -> str:
        def choose_replacement(match: re.Match) -> str:
            choices = alternatives.get(match[0].lower(), [match[0]])
            return choices[(seed + match.start()) % len(choices)]

        seed = zlib.crc32(sentence.encode())
        return re.sub(pattern, choose_replacement, sentence)

    def make_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matching_texts = batch["text"].filter(
                pc.match_substring_regex(batch["text"], pattern)
            )
            sentences = pc.split_pattern_regex(matching_texts, r"[.!?\n]+").flatten()
            sentences = sentences.filter(
                pc.match_substring_regex(sentences, pattern)
            ).unique()
            swapped = pa.array(map(swap_terms, sentences.to_pylist()), sentences.type)
            yield pa.record_batch({"sentence": sentences, "counterfactual": swapped})

    pairs = texts.select("text").mapInArrow(
        make_pairs, "sentence string, counterfactual string"
    )
    return pairs.filter("sentence != counterfactual").distinct()
