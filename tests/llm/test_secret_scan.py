"""Test secret scanning. All credentials in this file are synthetic."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
    read_sample_texts,
)
from tests.support import make_df, collect_rows
from tillroll.llm.queries import secret_scan
from tillroll.llm.secret_scan import find_secrets

HEX = "0123456789abcdef" * 2
FRAGMENTS = ["token", "PassWD", "api_key", "ſecret", "AKIA", "Q7" * 3, ": ", *'=" 😀\n']


def collect_base_spans(docs_df) -> dict[int, list[str]]:
    spans = {}
    for row in (
        find_secrets(docs_df).filter("base").orderBy("start", "detector").collect()
    ):
        spans.setdefault(row.doc_id, []).append(f"{row.kind}:{row.start}:{row.end}")
    return spans


def expected_spans(texts: dict[int, str]) -> dict[int, list[str]]:
    return {
        doc_id: spans
        for doc_id, text in texts.items()
        if (spans := brute_force.find_base_secrets(text))
    }


@settings(max_examples=4)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, HEX[:16], HEX[:7]]), min_size=10).map(
            "".join
        ),
        min_size=25,
    )
)
@example(
    [
        f'😀é TOKEN = "{HEX}" and AKIA{"A" * 12}, but not AKIA{"A" * 11} or {HEX[1:]}',
        "secret=token = hidden_by_the_short_match_before_it",
        "password=1234567 password=12345678",
        f"{HEX} " * 20_000,
    ]
)
def test_base_spans_match_brute_force(spark, texts):
    assert collect_base_spans(documents(spark, texts)) == expected_spans(
        dict(enumerate(texts))
    )


def test_classifies_secrets_by_owner_and_repository_counts(spark):
    locations_by_secret = {
        "mine_everywhere": [("ann", f"repo{n}") for n in range(12)],
        "two_of_us_have_it": [("ann", "a"), ("ann", "a"), (None, None)],
        "from_a_tutorial": [("ann", "a"), ("bob", "a"), ("cy", "c")],
        "forked_a_lot": [(f"owner{n % 2}", f"repo{n}") for n in range(10)],
    }
    rows = [
        (f"password={value}", *location)
        for value, locations in locations_by_secret.items()
        for location in locations
    ]
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, owner string, repository string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    findings_df = find_secrets(docs_df, "repository", "owner")
    assert set(
        collect_rows(findings_df, "value_sha256", "repositories", "owners", "verdict")
    ) == {
        (brute_force.digest("mine_everywhere"), 12, 1, "live"),
        (brute_force.digest("two_of_us_have_it"), 2, 2, "shared"),
        (brute_force.digest("from_a_tutorial"), 3, 3, "example"),
        (brute_force.digest("forked_a_lot"), 10, 2, "example"),
    }
    assert findings_df.count() == len(rows)


def test_reports_additional_secret_types_unless_widely_duplicated(spark):
    duplicated_text = "see ghp_" + "x" * 30
    texts = [
        "é ghp_" + "y" * 30,
        "https://ann:madeupword@db.example.com",
        "Zq81Lm0PqRs7TuVwXy3AbCdEfGh",
        "Donaudampfschifffahrtsgesellschaft",
        *((duplicated_text, "en", source) for source in "abc"),
    ]
    findings = collect_rows(
        find_secrets(documents(spark, texts)), "doc_id", "kind", "start", "end"
    )
    assert sorted(findings) == [
        (0, "opaque", 2, 36),
        (1, "url_password", 5, 23),
        (2, "opaque", 0, 27),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_base_spans(edge_case_documents(spark)) == expected_spans(
        edge_case_texts()
    )
    docs_df = documents(spark, [HEX])
    assert collect_base_spans(docs_df.union(docs_df)) == {0: ["hex:0:32"]}
    assert find_secrets(documents(spark, [])).count() == 0


def test_query_summarises_every_sample_document(spark, sample_dir):
    columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    rows = collect_by_id(secret_scan(spark, sample_dir), *columns)
    texts = read_sample_texts(sample_dir)
    assert rows.keys() == texts.keys()
    for doc_id, (*counts, base_digest, spans) in rows.items():
        base_spans = brute_force.find_base_secrets(texts[doc_id])
        assert counts == [
            sum(s.startswith(k) for s in base_spans)
            for k in ("assign", "access", "hex")
        ]
        assert base_digest == brute_force.digest(",".join(base_spans))
        assert set(base_spans) <= set(spans.split(","))
