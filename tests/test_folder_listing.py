"""Tests for file listing on a delivery with many subfolders. All files are synthetic."""

import pytest

from holdfast.sources.text_folder import read_folder, watch_folder_text


@pytest.mark.parametrize("open_folder", [read_folder, watch_folder_text])
def test_listing_does_not_launch_one_task_per_subfolder(spark, tmp_path, open_folder):
    num_folders = 40 + 4 * spark.sparkContext.defaultParallelism
    for file_id in range(num_folders):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}" / "export.csv").write_text("header\n")
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    open_folder(spark.newSession(), str(tmp_path))
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - existing_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert max((stage.numTasks for stage in stages if stage), default=0) < num_folders
