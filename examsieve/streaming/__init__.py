"""Tables maintained incrementally by Structured Streaming.

Events may be duplicated or arrive arbitrarily late, so no stream uses a watermark, and no result
depends on arrival order or batch boundaries.
"""
