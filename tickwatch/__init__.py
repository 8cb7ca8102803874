"""tickwatch: monitoring of keyed price series on Spark.

The library turns a feed of price ticks (entity, price, quote time, arrival
order) into three outputs, in batch and in Structured Streaming:

* deduplicated ticks: a tick is dropped when its quote time repeats the time
  of its entity's last accepted tick;
* running averages: for every accepted tick and every configured tumbling
  window size, the average price of the tick's window so far, honouring a
  grace period for late ticks;
* alarms: the relative change of each average from the series' previous
  average, kept when it reaches the window's tolerance.

Everything is expressed with DataFrame operators (window functions,
aggregates, one shuffle by arrival-order bucket) so the work spreads over a
cluster even when a single entity carries a large share of the ticks.
"""

from tickwatch.schemas import WindowSpec, TickLayout

__all__ = ["WindowSpec", "TickLayout"]
