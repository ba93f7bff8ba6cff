"""Ready-to-run plans over a raw-zone folder.

Each function takes a session and the folder holding the raw tables
(``player_events``, ``epoch_events``, ``stream_records``, ``csv_lines``, one Parquet
dataset each) and returns the result DataFrame. Jobs that write tables put them under a
fresh folder below the cluster's shared checkpoint folder unless told otherwise.
"""
