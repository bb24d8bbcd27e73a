import pytest

from tests.compare import create_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="session")
def corpus_dirs(spark, data_dir, tmp_path_factory):
    """Return the corpus directories by name: sample data, synthetic edge cases and empty tables."""
    edge_case_tables = {
        "documents": [
            (doc_id, text, source)
            for doc_id, (_, text, source) in enumerate(edge_case_documents())
        ],
        "labels": [(0, None), (1, 0), (99, 1)],
        "benchmark": [
            (1, None),
            (2, "two words"),
            (10, generate_text("repeated", 30)),
            (10, generate_text("repeated", 30)),
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "http://A.net/es/", "<article>a &lt; b</article>"),
        ],
    }
    dirs = {"ordinary": str(data_dir / "sf0.01")}
    for name, tables in {"awkward": edge_case_tables, "empty": {}}.items():
        dirs[name] = str(tmp_path_factory.mktemp(name))
        for table, schema in SCHEMAS.items():
            df = with_conflicting_columns(
                create_dataframe(spark, schema, tables.get(table, [])),
                "size",
                "score",
                "n_words",
                "host",
            )
            df.write.parquet(f"{dirs[name]}/{table}.parquet")
    return dirs
