"""Read-only reports over DataFrames for planning and auditing an erasure.

``lines`` are event lines with ``raw_line`` and a unique ``line_id``. ``criteria`` have a unique
``criterion_id`` and come from :func:`scrubline.operators.criteria.valid_criteria`. Duplicate lines
and duplicate criteria are counted separately.
"""
