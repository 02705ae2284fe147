"""Structured Streaming versions of the traffic rollups, click counts and
detail-page pairs.  Every query keeps its progress in a checkpoint folder and
writes through an idempotent sink, so a restart after a stop neither loses
nor repeats rows."""
