import os

# One thread for each Python worker: Spark already runs one worker for each core.
os.environ.setdefault("OMP_NUM_THREADS", "1")
