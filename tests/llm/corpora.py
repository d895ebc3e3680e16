"""Small synthetic corpora, including edge cases that every operator must handle."""

import os
import random
import re

from tests.builders import make_dataframe

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key row original chunks lines suspects owner part segment start mentions legal found digest
    n_words n_tokens kept spans hash
""".split()
CORPUS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMN_NAMES
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï cödé 漢字 😀 a b  c\x00d \x1c e\u0085f",
    "\n\nline\r\n\n  line\n",
    "x" * 5_000,
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows, num_partitions=3):
    """Build a corpus DataFrame from texts (IDs start at 0), (id, text) or (id, text, lang) tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    corpus_rows = [
        (
            doc_id,
            text,
            *(lang or ["en"]),
            text and len(text) or 0,
            *CONFLICTING_COLUMN_NAMES,
        )
        for doc_id, text, *lang in rows_with_ids
    ]
    return make_dataframe(spark, CORPUS_SCHEMA, corpus_rows).repartition(num_partitions)


def with_edge_case_rows(texts):
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[-1]), (None, None)]


def generate_text(seed, n_words, vocab_size=300):
    """Generate text from Zipf-distributed words such as 'w17', with low numbers most frequent."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    word_ids = random.Random(seed).choices(range(vocab_size), weights, k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def sentences(seed, n_words, alphabet="abcdefgh"):
    """Generate synthetic prose from a first-order Markov chain over words."""
    rng, words, word_id = random.Random(seed), [], 0
    for _ in range(n_words):
        word_id = (3 * word_id + int(rng.paretovariate(0.7))) % 500
        words.append(
            "".join(alphabet[int(d)] for d in f"{word_id:o}") + "." * (word_id % 9 == 0)
        )
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()
