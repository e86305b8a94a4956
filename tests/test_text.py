"""Tests for text cleaning and feature extraction. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, Tokenizer
from pyspark.sql.functions import col

from labelloop.functions.expressions import value_counts
from labelloop.operators.cleaning import TextCleaner
from labelloop.operators.features import Featurizer
from labelloop.queries import features, text
from labelloop.sources.lexicon import Lexicon
from tests.brute_force import bucket
from tests.helpers import make_dataframe, get_physical_plan

LEXICON = Lexicon(
    emoticons=[("=)", "grin"), ("xD", "giggle"), ("=E", "fangs"), ("o=)", "halo")],
    slang={"GM": "Good Morning", "GROSS": "Not Nice"},
)
TEXT_CLEANING_CASES = {
    "<b>Nice</b> day": "nice day",
    "1 < 2 and 3 > 2": "1 2",
    "a <b\n> c <d\r> e": "a b  c e",
    "see https://example.org/a?b=1, ok": "see ok",
    "HTTP://EXAMPLE.ORG": "httpexampleorg",
    "awww.so cute": "a cute",
    "great=)": "greatemojigrin",
    "o=)": "oemojigrin",
    "==)": "emojifangsmojigrin",
    "xD XD": "emojigiggle xd",
    "gm gm!": "good morning gm",
    "groß": "not nice",
    "ΟΔΟΣ İ": "οδος i̇",
    "@ann - well #done !": "ann  well done ",
    "fish &amp; chips": "fish amp chips",
    "Don’t CAFÉ": "don’t café",
    "a\xa0b\tc": "a b c",
    "!!!": "",
    "! !": " ",
    None: None,
}


def texts(spark, values):
    return make_dataframe(spark, [(value,) for value in values], "text string")


def test_cleaning_cases(spark):
    assert (
        dict(
            TextCleaner(LEXICON).transform(texts(spark, TEXT_CLEANING_CASES)).collect()
        )
        == TEXT_CLEANING_CASES
    )


def test_random_texts_match_brute_force(spark, world):
    rng = random.Random(1)
    fragments = [
        *"<>=)Eo^$.\\/ \n\r\t\xa0\x1c\u200b!aßÉ",
        "www.",
        "http://",
        "gm",
        "zz",
        " ",
        " ",
    ]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    featurizer = Featurizer(Lexicon(world.emoticons, world.slang))
    for row in featurizer.count_terms(texts(spark, samples)).collect():
        assert row.text_clean == world.clean(row.text)
        assert row.tokens == world.tokens(row.text)
        assert dict(zip(row.counts.indices, row.counts.values)) == Counter(
            map(bucket, row.tokens)
        )


def test_cleaner_handles_large_lexicon_and_pathological_input(spark):
    lexicon = Lexicon([(f"[{n}]", f"face{n}") for n in range(3000)])
    cleaned_df = TextCleaner(lexicon).transform(
        texts(spark, ["[2999]", "<" * 500_000 + "end"])
    )
    assert {row.text_clean for row in cleaned_df.collect()} == {"emojiface2999", "end"}


def test_cleaner_save_load_round_trip(spark, tmp_path):
    TextCleaner(LEXICON, inputCol="body", outputCol="plain").save(
        str(tmp_path / "cleaner")
    )
    cleaned_df = TextCleaner.load(str(tmp_path / "cleaner")).transform(
        texts(spark, TEXT_CLEANING_CASES).toDF("body")
    )
    assert {row.body: row.plain for row in cleaned_df.collect()} == TEXT_CLEANING_CASES


def test_tokens_match_mllib_tokenizer(spark):
    tokenized_df = Featurizer(LEXICON).tokenize(texts(spark, TEXT_CLEANING_CASES))
    for row in (
        Tokenizer(inputCol="text_clean", outputCol="theirs")
        .transform(tokenized_df)
        .collect()
    ):
        assert row.tokens == row.theirs


def test_features_match_mllib_idf(spark):
    posts_df = texts(spark, ["good good day", "bad day", "happy day", None, "! !"])
    features_df = Featurizer().featurize(posts_df, "text").features()
    for row in (
        IDF(inputCol="counts", outputCol="theirs")
        .fit(features_df)
        .transform(features_df)
        .collect()
    ):
        assert row.features.toArray() == pytest.approx(row.theirs.toArray())
    assert [bucket(token) for token in ("good", "bad", "")] == [168, 956, 372]


def test_value_counts(spark):
    arrays_df = make_dataframe(
        spark, [(["b", "a", "b", "b"],), ([],), (None,)], "values array<string>"
    )
    counts = [row[0] for row in arrays_df.select(value_counts(col("values"))).collect()]
    assert counts == [[("a", 1), ("b", 3)], [], None]


def test_term_counting_prunes_columns_and_avoids_shuffle(spark, data_dir):
    plan = get_physical_plan(features.hashed_term_counts(spark, data_dir))
    assert "ReadSchema: struct<id:bigint,text:string>" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.bucket_collisions,
        features.featurize_with_shared_idf,
        features.hashed_term_counts,
        text.remove_stop_words,
    ],
)
def test_each_text_is_cleaned_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("Punct") == 1


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir, world):
    posts_by_set = {"init": world.init, "test": world.test, "pool": world.pool}
    posts_by_set["all"] = world.init + world.test + world.pool
    rows = features.approx_vocabulary_size(spark, data_dir).collect()
    assert {row.set_name for row in rows} == set(posts_by_set)
    for row in rows:
        tokens = [
            token
            for post in posts_by_set[row.set_name]
            for token in world.tokens(post["text"])
        ]
        assert row.n_tokens == len(tokens)
        assert row.n_distinct == pytest.approx(len(set(tokens)), rel=0.01)
