"""Structured Streaming jobs that incrementally update tables as flights and corrections arrive.

No job uses a watermark, because late data must never be dropped. Results are independent of
micro-batch boundaries and arrival order.
"""
