"""Individual pipeline steps that can be run standalone.

Use these to debug an unexpected result by inspecting one step's output on the full input. They call the same
operators as the jobs and write no tables.
"""
