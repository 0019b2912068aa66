"""Individual pipeline steps, each run in isolation on a full input table.

Use them to inspect intermediate results, such as the rows that pass the denylist or a normalized
provider name, without running a whole job. They also allow each step to be tested independently.
"""
