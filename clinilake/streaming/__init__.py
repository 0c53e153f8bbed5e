"""Structured Streaming jobs: raw observation files appended to bronze as they
land, observations turned into measurement rows as they arrive, and condition
prevalence kept up to date while conditions stream in.  Progress lives in the
checkpoint folder of each query, so a restart neither loses nor repeats rows."""
