"""End-to-end jobs: each takes a session and a data folder and returns a DataFrame.

``batch`` holds jobs over stored tables; ``streams`` holds the Structured
Streaming jobs, which run their stream to completion over the stored topics
and return what the sink holds.
"""
