"""Streaming jobs that incrementally update stored tables as feed files arrive.

Each call processes the data added since the last call with the same `output_dir`, then returns the table.
Only the closed-weeks job uses a watermark; the others accept arbitrarily late data. Spark may replay the last
micro-batch after a restart, so every sink is idempotent.
"""
