"""Structured Streaming jobs: landing, cleaning and customer state as lines arrive.

Every job keeps its progress in a checkpoint folder and writes through a sink
that commits each micro-batch exactly once, so a stop and restart at any point
neither loses nor repeats a row. No watermark is set: a line is counted however
late it lands.
"""
