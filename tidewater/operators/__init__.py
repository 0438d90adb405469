"""DataFrame -> DataFrame operators, with no I/O and no actions.

Batch jobs and streaming queries share them.

* ``observations``: header rules, bad-line reasons, parsed and typed fields
* ``stations``: station data lines and duplicate keys
* ``weather``: station join, yearly maxima, unmatched readings
* ``identifiers``: superseded mappings, the resolution timeline, map reports
* ``prices``: exchange attachment, resolution, reshaping, drop reports
"""
