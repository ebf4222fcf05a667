"""End-to-end jobs: a sync run, the publish step and the scheduled daily job."""
