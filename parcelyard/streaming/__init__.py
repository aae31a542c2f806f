"""Streaming jobs that update tables incrementally as order sheets and tracking files arrive.

Merchant and broker data can arrive weeks late and must still be processed, so no job uses a
watermark. Every job can be stopped at any point and restarted without losing or duplicating rows.
"""
