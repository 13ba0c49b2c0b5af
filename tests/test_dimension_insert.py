"""New directors from export batches join the dimension with ids after the old ones."""

import os

from reelhouse import jobs


def test_insert_if_absent_job(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    existing = {r.director_name: r.director_id for r in jobs.surrogate_key_assignment(spark, folder).collect()}
    merged = jobs.dimension_insert_if_absent(spark, folder).collect()
    kept = {r.director_name: r.director_id for r in merged if not r.is_new}
    new_ids = sorted(r.director_id for r in merged if r.is_new)
    assert kept == existing
    assert new_ids == list(range(max(existing.values()) + 1, max(existing.values()) + 1 + len(new_ids)))
    again = {(r.director_name, r.director_id, r.is_new) for r in jobs.dimension_insert_if_absent(spark, folder).collect()}
    assert again == {(r.director_name, r.director_id, r.is_new) for r in merged}
