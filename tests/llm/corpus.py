"""Small test corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from pricewright.runtime.execution import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, n_edits: int, seed: int) -> str:
    """Create a near-duplicate by randomly replacing, deleting or inserting words."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        new_token = f"x{rng.randrange(50)}"
        tokens[index : index + 1] = rng.choice(
            [[new_token], [], [tokens[index], new_token]]
        )
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return create_small_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def find_connected_components(
    keys: Sequence, items: Sequence, are_linked: Callable
) -> list[tuple]:
    """Compare all pairs and return (key, smallest key in the component, link count) for each item."""
    components = [{index} for index in range(len(items))]
    n_links = Counter()
    for left, right in combinations(range(len(items)), 2):
        if are_linked(items[left], items[right]):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((keys[n] for n in component if keys[n] is not None), default=None)
        for component in components
    ]
    return [
        (key, component_ids[index], n_links[index]) for index, key in enumerate(keys)
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


@contextmanager
def without_python(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs at least one query and that no physical plan uses Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|PythonUDTF", "".join(plans)
    )
