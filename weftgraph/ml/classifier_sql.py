"""Reference SQL (DuckDB dialect) for the holdout split of the classifier.

It states which rows are usable and which side each lands on; tests run it
next to the Spark job and compare the rows.
"""

TRAIN_TEST_SPLIT = """
SELECT DISTINCT ON (row_id) row_id,
       CASE WHEN ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::UBIGINT % 5 = 0
            THEN 'test' ELSE 'train' END AS side
FROM training_rows
WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 4
  AND NOT coalesce(list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v))), false)
"""
