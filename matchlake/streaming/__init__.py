"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, because corrections arrive weeks late and must still be applied. The final
tables are independent of arrival order, batch boundaries and restarts.
"""
