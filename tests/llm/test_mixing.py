import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courseloom.llm.frames import row_hash
from courseloom.llm.mixing import MixtureConfig, allocate_leaf_quotas, mix_sources
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)
from tests.support import create_df, collect_as_dict

LEAVES_SCHEMA = "domain string, lang string, source string, tokens long"


def compute_quotas(
    spark, leaves: list[tuple], budget: int, **config_kwargs
) -> dict[str, int]:
    size = budget / sum(leaf[-1] for leaf in leaves)
    return collect_as_dict(
        allocate_leaf_quotas(
            create_df(spark, leaves, LEAVES_SCHEMA),
            MixtureConfig(size=size, **config_kwargs),
        ),
        "source",
        "quota",
    )


def test_weights_multiply_across_hierarchy_levels(spark):
    leaves = [
        ("web", "en", "a", 900),
        ("web", "en", "b", 900),
        ("web", "de", "c", 900),
        ("books", "en", "d", 900),
    ]
    weights = {
        "domain_weights": {"web": 3},
        "lang_weights": {"en": 2},
        "source_weights": {"a": 4},
    }
    assert compute_quotas(spark, leaves, 1000, **weights) == {
        "a": 400,
        "b": 100,
        "c": 250,
        "d": 250,
    }


@pytest.mark.parametrize(
    "b, c, expected",
    [
        (900, 900, {"a": 10, "b": 190, "c": 200, "d": 400}),
        (50, 900, {"a": 10, "b": 50, "c": 340, "d": 400}),
        (50, 100, {"a": 10, "b": 50, "c": 100, "d": 640}),
    ],
)
def test_redistributes_unfilled_quota_to_siblings_before_ancestors(
    spark, b, c, expected
):
    leaves = [
        ("web", "en", "a", 10),
        ("web", "en", "b", b),
        ("web", "de", "c", c),
        ("books", "en", "d", 900),
    ]
    assert compute_quotas(spark, leaves, 800) == expected


def test_zero_weight_branch_adds_no_capacity(spark):
    leaves = [
        ("web", "en", "a", 10),
        ("web", "en", "banned", 900),
        ("books", None, "d", 100),
    ]
    assert compute_quotas(
        spark, leaves, 200, max_epochs=2, source_weights={"banned": 0}
    ) == {"a": 20, "d": 180}
    assert compute_quotas(
        spark, leaves, 5000, max_epochs=2, source_weights={"banned": 0}
    ) == {"a": 20, "d": 200}


def test_each_leaf_fills_quota_in_seeded_epoch_order(spark, as_if_large):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["small"] * 40 + ["books"] * 400
    rows = make_edge_case_rows() + [
        (i, "w " * rng.randint(0, 30), rng.choice(["en", "de"]), source)
        for i, source in enumerate(sources, 10_000)
    ]
    config = MixtureConfig(
        size=0.07,
        max_epochs=3,
        domains={"hot": "web", "small": "web"},
        domain_weights={"web": 2},
        seed=5,
    )
    docs = create_documents_df(spark, rows)
    mixture_df = mix_sources(docs, config)
    assert mixture_df.select("document.*").dtypes == docs.dtypes
    actual = collect_sorted_tuples(
        mixture_df,
        "document.lang",
        "document.source",
        "quota",
        "document.doc_id",
        "epoch",
        "n_tokens",
    )

    sort_keys_col = F.array(
        *(
            F.shiftrightunsigned(F.xxhash64(F.lit(5), F.expr(f"{n}L"), row_hash()), 1)
            for n in range(3)
        )
    )
    candidates_by_leaf = defaultdict(Counter)
    for lang, source, doc_id, text, sort_keys in docs.select(
        "lang", "source", "doc_id", "text", sort_keys_col
    ).collect():
        candidates_by_leaf[lang, source].update(
            (epoch, sort_key, doc_id, len(split_words(text)) + 1)
            for epoch, sort_key in enumerate(sort_keys)
        )
    expected, leaves = [], {row[:3] for row in actual}
    for lang, source, quota in leaves:
        cumulative_tokens = 0
        for (epoch, _, doc_id, tokens), row_count in sorted(
            candidates_by_leaf[lang, source].items()
        ):
            expected += (
                [(lang, source, quota, doc_id, epoch, tokens)]
                * row_count
                * (cumulative_tokens < quota)
            )
            cumulative_tokens += tokens * row_count
    assert actual == sort_rows(expected) and {row[4] for row in actual} == {0, 1, 2}
    budget = 0.07 * sum(len(split_words(row[1])) + 1 for row in rows)
    assert len(leaves) == len(candidates_by_leaf) and sum(
        quota for *_, quota in leaves
    ) == pytest.approx(budget, abs=5)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = create_documents_df(
        spark, [(doc_id, "a b c", "en", "web") for doc_id in range(100)]
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            mix_sources(df, MixtureConfig(size=0.5, seed=seed)), "document.doc_id"
        )
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 50
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), MixtureConfig()).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig(lang_weights={"en": -1})
