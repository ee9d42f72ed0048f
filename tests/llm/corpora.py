"""Small synthetic corpora and helpers for the tests."""

import random

from oddsmith.operators.frames import with_columns, create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size score features matches copies digest spans kept anchor label weight target draw "
    "probability prediction count component_id _salt _rank"
).split()


def generate_random_words(rng, n_words, vocabulary=5000):
    """Generate random words that are unlikely to repeat by chance."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    """Return a near-duplicate of ``words`` with random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), vocabulary=30
        )
    return words


def generate_texts_with_duplicates(seed):
    """Generate texts keyed by ID with exact and near-duplicates, shared passages, repeats and edge cases."""
    rng = random.Random(seed)
    passages = [generate_random_words(rng, size) for size in (20, 34, 35, 36, 52, 90)]
    texts = [None, "", " \t\n", "a", "a" * 450, "ab " * 130, "é" * 170]
    texts += ["x\x00y " * 60, "漢字 " * 40]
    for _ in range(45):
        words = generate_random_words(rng, rng.randrange(60))
        for passage in rng.sample(passages, rng.randrange(3)):
            words += passage[rng.randrange(3) :] + generate_random_words(
                rng, rng.randrange(25)
            )
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
    base_words = generate_random_words(rng, 160)
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(4)))
        for _ in range(14)
    ]
    texts += [" ".join(passages[-1] * 3), texts[-1].upper(), *rng.choices(texts, k=8)]
    return dict(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from an ``{id: text}`` dict or ``(id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return with_columns(df, **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"))


def create_dirty_documents_df(spark, texts):
    """Create a DataFrame that reduces to ``texts`` after deduplicating by ID and dropping null IDs."""
    doc_id, text = next(
        (doc_id, text) for doc_id, text in texts.items() if text and len(text) > 9
    )
    dirty_rows = [
        (doc_id, text),
        (doc_id, text[:3]),
        (doc_id, None),
        (None, text),
        (None, None),
    ]
    df = documents(spark, [*texts.items(), *dirty_rows])
    return with_conflicting_columns(
        with_columns(df, lang="string(NULL)", n_chars="bigint(NULL)")
    )


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    result = {row.doc_id: tuple(row[name] for name in columns) for row in rows}
    assert len(result) == len(rows)
    return result


def find_true_spans(flags):
    """Return the start and exclusive end of each run of true values."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))
