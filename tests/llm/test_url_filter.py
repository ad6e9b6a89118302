import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from footfall.llm.queries import URL_RULES, url_verdicts
from footfall.llm.url_filter import (
    RuleMiningConfig,
    classify_urls,
    create_rules_table,
    mine_rules,
    url_tokens,
)
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_native_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def create_pages_df(spark, urls):
    pages_df = create_literal_table(
        spark, list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    return with_conflicting_columns(pages_df)


def assert_rules_match_brute_force(mined_rules_df, labelled_df, min_count):
    baskets = labelled_df.select(url_tokens("url"), "verdict").collect()
    constant_tokens = set.intersection(*(set(basket) for basket, _ in baskets))
    verdicts_by_itemset = defaultdict(list)
    for basket, verdict in baskets:
        for size in (1, 2, 3, 4):
            for itemset in combinations(set(basket) - constant_tokens, size):
                verdicts_by_itemset[frozenset(itemset)].append(verdict)
    rules = {
        (itemset, verdict): (n / len(verdicts), n / len(baskets))
        for itemset, verdicts in verdicts_by_itemset.items()
        for verdict, n in Counter(verdicts).items()
        if n >= min_count and n / len(verdicts) >= 0.9
    }
    expected = [
        (sorted(itemset), verdict, confidence, support)
        for (itemset, verdict), (confidence, support) in rules.items()
        if all(
            rules.get((itemset - {token}, verdict), [0])[0] < confidence
            for token in itemset
        )
    ]
    assert_same_rows(
        [(sorted(row.tokens), *row[1:]) for row in mined_rules_df.collect()], expected
    )


def test_sample_urls_use_longest_matching_rule(spark, sample):
    classified_df = url_verdicts(spark, str(sample))
    assert_native_plan(classified_df)
    rows_by_page_id = {row.page_id: row for row in classified_df.collect()}
    urls = read_sample_rows(sample, "pages", "page_id", "url")
    assert len(rows_by_page_id) == len(urls)
    for page_id, url in urls:
        host, _, rest = url.split("://")[1].partition("/")
        path = "/" + rest.split("?")[0].split("#")[0]
        matching_rules = [
            (len(rule_host + rule_path), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in URL_RULES
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        row = rows_by_page_id[page_id]
        expected = max(matching_rules, default=(0, None, row.verdict))[1:]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected)
    assert {row.verdict for row in rows_by_page_id.values() if row.mined_rule} == {
        "allow",
        "block",
    }


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_urls_and_rules(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "x://É.Example.ORG/es/A\n#b?c",
            "É.example.org",
            "/es/A\n",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a?b://tie.example/x://y", "tie.example", "/x://y", "tie.example", "block"),
        ("a?b://tie.example/x://y", "tie.example", "/x://y", "tie.example", "block"),
        (
            f"://{'a.' * 50_000}net/{'b/' * 50_000}",
            f"{'a.' * 50_000}net",
            "/" + "b/" * 50_000,
        ),
    ]
    cases[-1] += (None, "allow")
    edge_case_rules = [
        ("TIE.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/", "block"),
    ]
    rules_df = create_rules_table(spark, [*URL_RULES, *edge_case_rules])
    classified_df = classify_urls(
        create_pages_df(spark, [url for url, *_ in cases]), rules_df
    )
    assert to_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_rows(cases)
    assert_columns_preserved(classified_df)


def test_mined_rules_match_brute_force_and_classify_new_urls(spark):
    rng, labelled_rows = random.Random(0), []
    for _ in range(400):
        site = rng.choice(["free", "shop", "news"])
        topic = rng.choice(["bets", "books", "tea"])
        is_blocked = (site, topic) == ("free", "bets") or rng.random() < 0.03
        url = f"http://{site}.example/{topic}?{rng.choice('xy')}"
        labelled_rows.append((url, "block" if is_blocked else "allow"))
    labelled_df = create_literal_table(
        spark, [*labelled_rows, ("http://x/", None)], "url STRING, verdict STRING"
    )
    mined_rules_df = mine_rules(labelled_df, RuleMiningConfig(min_support=0.02))
    assert_rules_match_brute_force(mined_rules_df, labelled_df.dropna(), min_count=8)

    new_urls = [
        "https://free.other/bets/1",
        "https://free.other/tea",
        "https://unknown/",
    ]
    classified_df = classify_urls(
        create_pages_df(spark, new_urls), create_rules_table(spark, []), mined_rules_df
    )
    rows = sorted(classified_df.collect())
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]
    assert set(rows[0].mined_rule.split()) == {"host:free", "path:bets"}
    assert rows[2].mined_rule is None


def test_mined_rules_are_exact_for_urls_with_many_frequent_tokens(spark):
    rng, labelled_rows = random.Random(1), []
    for _ in range(150):
        tokens = rng.sample("abcdefghijklmnopq", rng.choice([3, 8, 13, 14]))
        is_blocked = {"a", "b", "c"}.issubset(tokens) or rng.random() < 0.05
        labelled_rows.append(
            (f"http://x/{'/'.join(tokens)}", "block" if is_blocked else "allow")
        )
    for tokens in (*combinations("stuv", 3), "stuv"):
        labelled_rows += [
            (f"http://x/{'/'.join(tokens)}", "block" if len(tokens) == 4 else "allow")
        ] * 7
    labelled_rows.append((f"http://x/{'/'.join('ghijklmnopqstuv')}", "block"))
    labelled_rows += [(f"http://x/?{'&'.join(map(str, range(30)))}", "block")] * 8
    labelled_df = create_literal_table(
        spark, labelled_rows, "url STRING, verdict STRING"
    )
    mined_rules_df = mine_rules(labelled_df, RuleMiningConfig(min_count=8))
    assert_rules_match_brute_force(mined_rules_df, labelled_df, min_count=8)
    assert {len(row.tokens) for row in mined_rules_df.collect()} >= {1, 3, 4}


def test_empty_input_returns_no_verdicts(spark):
    rules_df = create_rules_table(spark, URL_RULES)
    assert classify_urls(create_pages_df(spark, []), rules_df).collect() == []
