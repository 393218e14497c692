"""The bronze layer: raw uploads, the tables over them, and their maintenance."""
