"""Tests that operator output is unchanged when corpus read tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.support import TextGenerator, documents, tokenizer_file
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import cyclic_weights, mix_sources
from tillroll.llm.near_dedup import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import SOURCE_WEIGHTS, TOKENIZER
from tillroll.llm.secret_scan import find_secrets
from tillroll.scratch import materialize

OPERATORS = {
    "secrets": find_secrets,
    "lines": drop_repeated_lines,
    "near_copies": near_duplicate_groups,
    "mix": lambda docs: mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).pieces,
    "packing": lambda docs: pack_documents(docs, tokenizer_file(TOKENIZER)),
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after half a batch."""

    def inject_failure(batches):
        for batch in batches:
            if not TaskContext.get().attemptNumber():
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("the task is lost")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retry_does_not_change_output(spark, operator):
    generator = TextGenerator(3)
    # The credentials are synthetic test data.
    texts = [
        f"{generator.text(200)}\nRead more\ntoken=made-up-{n % 7}" for n in range(40)
    ]
    texts += [generator.edited(text, 1) for text in texts[:10]]
    rows = [(text, "en", "abc"[n % 3]) for n, text in enumerate(texts)]
    docs = materialize(documents(spark, rows).repartition(2, "doc_id"))
    expected = sorted(operator(docs).collect())
    assert expected and sorted(operator(fail_first_attempt(docs)).collect()) == expected
