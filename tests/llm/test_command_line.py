"""Test the corpus operator CLI. The email address and key are synthetic."""

import pytest

from mergelens.llm import pseudonyms, queries
from mergelens.llm.__main__ import main
from tests.llm.made_up import make_documents_df, write_tables


def test_writing_pseudonyms_requires_user_supplied_key(spark, tmp_path, configure):
    text = "write to ann@example.org"
    output_dir = tmp_path / "output"
    tables_dir = write_tables(tmp_path, documents=make_documents_df(spark, [(1, text)]))
    args = ["pseudonyms", "--tables", tables_dir, "--output", str(output_dir)]
    with pytest.raises(SystemExit):
        main(args)
    assert not output_dir.exists()

    configure({queries.KEY_SETTING: "made-up key"})
    main(args)
    output_df = spark.read.parquet(str(output_dir))
    assert (
        output_df.first().text
        != text
        == pseudonyms.depseudonymise(output_df, "made-up key").first().text
    )
