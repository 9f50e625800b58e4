"""Streaming jobs that keep stored tables up to date as files arrive.

Each job processes all available input and stops; rerun it with the same output to resume. Votes can arrive
months late and must not be dropped, so there are no watermarks: late rows update the stored results. The stored
tables are the only state, so a stream can be restarted on a cluster of any size.
"""
