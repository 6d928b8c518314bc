"""Japanese labels and message templates for notifications, in the format recipients expect."""

from typing import NamedTuple


class MessageStyle(NamedTuple):
    """The color, icon and phrase used to display a status in a message."""

    color: str
    icon: str
    phrase: str


# Profit statistics: section title, then total, mean, max, min, org count, run time and run date.
STATISTICS = "全体統計"
TOTAL_PROFIT = "合計粗利"
MEAN_PROFIT = "平均粗利"
MAX_PROFIT = "最大粗利"
MIN_PROFIT = "最小粗利"
ORG_COUNT = "対象組織数"
RUN_TIME = "実行日時"
RUN_DATE = "実行日"

# Trend digest: headline (takes a day count), ranking title and rank label.
TREND_HEADLINE = "📊 粗利推移分析結果 (過去%d日間)"
RANKING = "組織別トップ%d"
RANK_LABEL = "%d位"

# Period digest: headline, then sections for the period, org, totals and most recent days.
PERIOD_HEADLINE = "売上・コスト・粗利レポート (%s ~ %s)"
PERIOD_SECTION = "*売上・コスト・粗利レポート*\n期間: %s ~ %s"
ORG_SECTION = "*会社:* %s\n*倉庫:* %s"
TOTALS_SECTION = "*【期間合計】*\n売上高: %s\nコスト: %s\n粗利益: %s\n粗利率: %s"
DAYS_SECTION = "*【日別詳細（最新%d日分）】*\n```\n%s\n%s\n```"
# Row format and column headers of the digest's daily table: date, sales, cost, profit and margin.
DAY_LINE = "%-10s %12s %12s %12s %8s"
DAY_HEADINGS = ("日付", "売上", "コスト", "粗利", "粗利率")

# Alerts: details title, labels for the level and both thresholds, and the style for each level.
ALERT_DETAILS = "粗利アラート詳細"
ALERT_LEVEL = "レベル"
WARNING_LIMIT = "警告閾値"
CRITICAL_LIMIT = "危険閾値"
ALERT_STYLES = {
    "CRITICAL": MessageStyle("danger", "🚨", "緊急: 粗利が危険レベルまで低下"),
    "WARNING": MessageStyle("warning", "⚠️", "警告: 粗利が閾値を下回りました"),
    "INFO": MessageStyle("warning", "ℹ️", "情報: 最低日次粗利が閾値を下回りました"),
    "NORMAL": MessageStyle("good", "✅", "粗利正常"),
}

# Scheduled summaries: headline (takes an icon, phrase and day count) and the style for each status.
RUN_HEADLINE = "%s %s (過去%d日間)"
RUN_STYLES = {
    "success": MessageStyle("good", "📊", "粗利分析結果"),
    "warning": MessageStyle("warning", "⚠️", "粗利低下警告"),
    "no_data": MessageStyle("warning", "📊", "データなし"),
}

# Weekly comparison: headline, title, this week's mean, change and total, and a style per outcome.
WEEK_HEADLINE = "%s 週次粗利比較レポート (第%d週)"
WEEK_COMPARISON = "先週比較"
WEEK_MEAN = "今週平均粗利"
WEEK_CHANGE = "変化率"
WEEK_TOTAL = "今週合計"
VERDICT_STYLES = {
    "improved": MessageStyle("good", "📈", "改善"),
    "worse": MessageStyle("danger", "📉", "悪化"),
    "flat": MessageStyle("warning", "📊", "横ばい"),
    "not_enough_data": MessageStyle("good", "📊", "データ不足"),
}

# Outlier alert: headline, title, and labels for the posting's org, date, amount and reason.
OUTLIER_HEADLINE = "⚠️ 異常値を検出しました (%d)"
OUTLIER_DETAILS = "異常値"
OUTLIER_FIELDS = ("組織", "日付", "金額", "理由")

# Data delay alert: headline (takes the hours without data), title and check time label.
DELAY_HEADLINE = "⚠️ データ遅延: %d時間以上データが届いていません"
DELAY_DETAILS = "データ遅延"
CHECK_TIME = "確認時刻"

# Error notification: headline, title, and labels for what failed, the error message and the time.
ERROR_HEADLINE = "❌ 粗利分析エラー"
ERROR_DETAILS = "エラー詳細"
ERROR_FIELDS = ("対象", "エラー内容", "発生時刻")
