"""Default message templates for leaderboards, alerts and order outcomes, overridable per job."""

from clickweir.operators.ranking import LeaderboardFormat

# The shop's downstream consumers depend on these exact strings.
ITEM_LEADERBOARD = LeaderboardFormat(
    header="时间:{time}",
    entry="No:{position}商品id:{key}浏览量:{count}",
    footer="=============",
    first_position=0,
)
URL_LEADERBOARD = LeaderboardFormat(
    header="时间:{time}",
    entry="No:{position},url:{key},浏览量:{count}",
    footer="=============",
    first_position=1,
)
DAILY_LIMIT_EXCEEDED = "点击超过每日上限{limit}"
FAILURE_STREAK = "短时间内连续登录失败报警"
FAILURE_PAIR = "第一次失败时间：{first}，第二次失败时间：{second}"
ORDER_PAID = "payed success"
ORDER_TIMED_OUT = "timeout"
