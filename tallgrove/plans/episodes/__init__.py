"""Offline policy evaluation and learning from logged card game and lander episodes."""
