"""Small test corpora. All text is synthetic, including the insults."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES = {
    "aa": "ka lo mi ra tu ne so pa vi de".split(),
    "bb": "sch ung ein ber ach tz ür keit".split(),
    "cc": "eau oi ment è ier que çon aux".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc variant key group row node component place words gram template start stop spans runs "
    "label draw choice holder sketch weight rest range score kept _value _match _key _packed "
    "_key_doc _key_source _size _taken _salt n_rows"
).split()


def make_prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return (
        "".join(word + rng.choice(separators) for word in words).rstrip(" ,.\n") + "."
    )


def perturb_text(text, seed, n_edits):
    """Return the text with random words replaced or dropped."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"new{rng.randrange(50)}"]])
    return " ".join(words)


def make_junk_text(seed, n_words):
    words = make_prose(seed, n_words).split()
    return (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(15)),
    )[seed % 4]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus(spark, texts):
    """Build a multi-partition DataFrame of documents with IDs starting at 0."""
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty and very long texts, duplicate rows and IDs."""
    duplicate_row = make_document(6, make_prose(6, 60))
    return [
        make_document(1, None, None, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c"),
        make_document(4, make_prose(4, 60_000, "bb"), "bb", "books"),
        make_document(5, "x" * 300_000),
        duplicate_row,
        duplicate_row,
        make_document(7, make_prose(70, 40)),
        make_document(7, make_prose(71, 40)),
        make_document(None, make_prose(8, 40), source=None),
        make_document(-9, "Ünï\u00a0çödé\x00 😀 ΣΑΣ İ e\u0301 MIT license"),
    ]


def make_edge_case_corpus(spark):
    """Build a corpus from ``make_edge_case_rows``, adding each column in ``COLLIDING_COLUMNS``."""
    return make_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def preserves_extra_columns(result, *excluded):
    """Return whether ``make_edge_case_corpus``'s extra columns are unchanged, except ``excluded``."""
    columns = [name for name in COLLIDING_COLUMNS if name not in excluded]
    return result.select(*columns).distinct().collect() == [("mine",) * len(columns)]
