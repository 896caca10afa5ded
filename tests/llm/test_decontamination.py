"""Tests that MinHash contamination search matches a brute-force comparison of all item-document pairs."""

import random

import regex

from growthsieve.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    shingle_set,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_recall_and_containment_match_brute_force_for_any_block_size(spark):
    rng = random.Random(1)
    items = [
        generate_text(1000 + size, size)
        for size in (5, 6, 7, 9, 12, 13, 20, 21, 36, 37, 60, 150, 700)
    ]
    texts = []
    for i in range(200):
        words = rng.choice(items).split()
        if i % 3 == 1:
            words[rng.randrange(len(words))] = "edited"
        if i % 3 == 2:
            words = words[: int(len(words) * rng.uniform(0.6, 1))]
        prefix_length = 20_000 if i % 50 == 0 else rng.randrange(300)
        texts.append(
            " ".join(
                [
                    generate_text(i, prefix_length),
                    *words,
                    generate_text(-i, rng.randrange(50)),
                ]
            )
        )
    item_shingle_sets = [shingle_set(split_lowercase_words(item)) for item in items]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(
            shingle_set(split_lowercase_words(text)) for text in texts
        )
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert 80 < len(expected) < 180
    for block_bytes in (1 << 20, 8000):
        matches_df = find_contamination(
            documents(spark, texts),
            documents(spark, items, ITEMS_SCHEMA),
            block_bytes=block_bytes,
        )
        assert_rows(matches_df.select("doc_id", "item_id", "containment"), expected)


def reference_contamination(texts, items):
    """Yield (doc_id, item_id, containment) matches by brute force, tokenizing with the ``regex`` module."""
    unspaced_scripts = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}ー"
    word_pattern = regex.compile(
        rf"(?V1)[{unspaced_scripts}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{unspaced_scripts}]]+"
    )
    texts, items = (
        {
            key: word_pattern.findall(" ".join(split_lowercase_words(text)))
            for key, text in rows
        }
        for rows in (texts, items)
    )
    for doc_id, words in texts.items():
        doc_shingles = set().union(
            *(shingle_set(words, width) for width in range(1, 6))
        )
        for item_id, item_shingles in (
            (key, shingle_set(item)) for key, item in items.items() if item
        ):
            if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def test_finds_short_quoted_and_unspaced_items_in_long_texts(spark):
    items = [
        "Zebra",
        "blue zebra",
        "one two three",
        "who wrote Hamlet first",
        generate_text(7, 12),
        "l’été où ça gèle — déjà",
    ]
    items += ["日本で一番高い山は何ですか", "東京タワー", "ประเทศไทย"]
    templates = [
        "{}",
        "“{}”",
        "«\xa0{}\xa0»",
        "次の問題「{}？」に答えよ",
        "質問は{}です。",
        "x—{}…😀",
    ]
    passages = [template.format(item) for item in items for template in templates]
    passages += ["zebras", "one two, not three", "日本で二番目に高い山", "zebraé"]
    texts = [
        f"{generate_text(seed, 100)} {passage} {generate_text(-seed, 4)}"
        for seed, passage in enumerate(passages, 100)
    ]
    expected = list(reference_contamination(enumerate(texts), enumerate(items)))
    assert len(expected) == len(templates) * (len(items) + 1)
    matches_df = find_contamination(
        documents(spark, texts), documents(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(matches_df.select("doc_id", "item_id", "containment"), expected)


def test_null_duplicate_and_edge_case_rows_are_evaluated_independently(spark):
    item = generate_text(1, 20)
    items_df = documents(
        spark,
        [(7, item), (7, item), (3, item), (4, None), (5, "?!"), (None, "two words")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(2, 40)),
        (None, "words two and two wordsmiths"),
    ]
    contaminated_rows = [
        (20, f"Quote: “{item.upper().replace(' ', ', ')}!"),
        (21, item),
        (21, item),
        (None, "Just two words."),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    matches_df = find_contamination(docs_df, items_df)
    expected = [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean_rows] + [
        (None, True, 1, 1.0, None)
    ]
    assert_rows(
        contamination_report(docs_df, matches_df),
        expected + [(doc_id, True, 2, 1.0, 3) for doc_id in (20, 21, 21)],
    )
    assert_rows(drop_contaminated(docs_df, matches_df), documents(spark, clean_rows))


def test_no_items_or_empty_texts_return_no_matches(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                documents(spark, ["some text"]), documents(spark, [], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_contamination(
                documents(spark, [None, ""]),
                documents(spark, [generate_text(1, 9)], ITEMS_SCHEMA),
            )
        )
        == []
    )
