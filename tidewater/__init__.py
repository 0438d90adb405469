"""tidewater: Spark-native jobs for weather maxima and security price loading.

Two families of data work live here:

* Weather: parse fixed-width station lists and daily observation lines (or
  read typed readings), join them on the station key and compute the highest
  temperature per year and country, in batch or as a running stream.
* Prices: read vendor quotes, attach the exchange, resolve each vendor
  identifier to internal securities as of the price date using a validity-ranged
  identifier map, refuse identifiers that were superseded, revive expired ones
  that are still quoted, and reshape the wide quotes into long security prices.

Operators are plain DataFrame -> DataFrame functions (``tidewater.operators``);
jobs that read tables and write results live in ``tidewater.plans``; the
streaming forms live in ``tidewater.streaming``.
"""

__version__ = "0.1.0"
