"""Structured Streaming jobs: ledger balances and current deal state.

Both read extract files as a file stream with a fixed schema, keep their
state in the checkpoint folder (so a restart continues exactly where the last
committed micro-batch ended), and after every micro-batch merge what has
changed into a result table.  State is kept in RocksDB, so it spills to disk.
"""
