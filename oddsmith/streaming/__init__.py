"""Structured Streaming jobs over input directories that continuously receive new files.

Monthly records can arrive years late and out of order, so no job uses a watermark. Small state is kept in
Spark's state store; state that grows with the number of loans is kept in the output table itself.
"""
