"""Runtime utilities shared by all jobs: file access, scratch space and Arrow batches."""
