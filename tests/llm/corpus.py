"""A small edge-case test corpus with synthetic languages and texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "na", "mi"],
    "bb": ["sch", "ung", "ber", "ein", "ö", "lich"],
    "cc": ["ло", "ра", "ние", "ст", "вы", "да"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component_id",
        "keep_id",
        "kept",
        "group_size",
        "n_tokens",
        "token_ids",
        "lang_pred",
        "size",
    ),
    *(
        "copies",
        "toxicity",
        "pii_spans",
        "id",
        "key",
        "row",
        "others",
        "label",
        "draw",
        "pool",
        "shard",
        "facts",
    ),
    *(
        "_annotation",
        "_group",
        "_group_salt",
        "_identity",
        "_turn",
        "_mix_pool",
        "odd.name",
    ),
)


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_word(text, index):
    words = text.split()
    words[index % len(words)] = f"typo{index}"
    return " ".join(words)


def edge_case_texts():
    """Return regular texts, exact duplicates (a third), near-duplicates, shared passages and boundary cases."""
    article = generate_text("article", 400)
    boilerplate = generate_text("notice", 40)
    texts = [generate_text(i, 5 + 7 * i) for i in range(40)]
    texts += [generate_text("popular", 60)] * 40
    texts += [replace_word(article, index) for index in range(0, 400, 20)]
    texts += [
        f"{generate_text(i + 100, 30)} {boilerplate}\n{generate_text(i + 200, i)}"
        for i in range(3)
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "\t\n",
        "a",
        "A",
        "a b",
        "a  b",
        "a\r\n\x0b\x0cb",
        " a b",
        "a\xa0b",
        "a\x1cb",
        "a\0",
    ]
    texts += ["É", "é", "1234 !?", "😀 漢字 ▁x", "<s> it's <|endoftext|>"]
    texts += ["la " * 80, "x" * 30_000, generate_text("long", 70_000)]
    random.Random(1).shuffle(texts)
    return texts


def edge_case_documents():
    sources = ["web", "web", "web", "Books", "code", "é", None]
    return [
        (3 * i - 50, text, "aa", sources[i % 7])
        for i, text in enumerate(edge_case_texts())
    ]
