"""Names and reference values for the synthetic data. All values are fictional."""

from __future__ import annotations

from typing import NamedTuple

LEGAL_FORMS = ("ООО", "АО", "ПАО", "ЗАО", "НПО")
NAME_SYLLABLES = (
    "ба",
    "ве",
    "ги",
    "до",
    "зу",
    "ка",
    "ле",
    "ми",
    "но",
    "ру",
    "са",
    "те",
    "фи",
    "цо",
    "шу",
)
SYLLABLES_PER_NAME = 5
NAME_ENDINGS = ("маш", "лит", "пласт", "прибор", "опт")
REGIONS = (
    "Верхнеозёрский край",
    "Заболотная область",
    "Лукоморский округ",
    "Старогорская область",
    "Тихорецкий край",
)
CITIES = (
    "Белоярь",
    "Дальнереченка",
    "Кремнегорск",
    "Новолесье",
    "Озёрный Яр",
    "Светлодол",
    "Усть-Каменка",
)
PAYMENT_TERMS = (
    "Аванс 30%",
    "Полный аванс",
    "По факту приёмки",
    "Через 20 дней",
    "Через 60 дней",
)
CONTRACT_NUMBER = "П-%d/%s"

SITES = ("Северная площадка", "Южная площадка", "Опытный завод")
DEPARTMENT_NAMES = (
    "Литейный цех",
    "Механический цех",
    "Цех упаковки",
    "Электроцех",
    "Ремонтная база",
    "Лаборатория",
    "Хозяйственный отдел",
    "Транспортный цех",
)
NUMBERED_DEPARTMENT = "Участок %d"
COST_CENTER_PREFIX = "МВЗ"
MANAGERS = (
    "Ветлугин О.Д.",
    "Громцева И.Л.",
    "Долгих Н.Т.",
    "Ельцов Б.Ю.",
    "Журавель Т.С.",
)
BUYERS = (
    "Зимогоров Л.Е.",
    "Ирисова В.К.",
    "Кедрин Г.А.",
    "Лучко М.Ф.",
    "Мятлева Ю.Р.",
    "Невзоров Э.П.",
)
WAREHOUSES = (
    "Центральный терминал",
    "Тёплый ангар",
    "Открытая площадка",
    "Цеховая кладовая",
)
REJECT_REASONS = ("Коррозия", "Пересортица", "Нет сертификата", "Повреждено в пути")


class Item(NamedTuple):
    name: str
    category: str
    uom: str
    lowest_price: int
    highest_price: int


ITEMS = (
    Item("Чушка алюминиевая АК12", "Цветные металлы", "кг", 180, 260),
    Item("Пруток латунный Ø16", "Цветные металлы", "кг", 520, 790),
    Item("Хомут червячный 20–32", "Трубопроводная арматура", "шт", 12, 35),
    Item('Кран шаровой 3/4"', "Трубопроводная арматура", "шт", 380, 1150),
    Item("Лента конвейерная, 500 мм", "Резинотехника", "м", 1400, 3100),
    Item("Ремень клиновой Б-1800", "Резинотехника", "шт", 240, 680),
    Item("Масло индустриальное И-40", "Масла и смазки", "л", 95, 210),
    Item("Провод монтажный 0,75", "Электрика", "м", 9, 28),
    Item("Контактор 40 А", "Электрика", "шт", 1900, 5600),
    Item("Набор метчиков М3–М12", "Инструмент", "компл", 2700, 9400),
    Item("Поддон деревянный 1200×800", "Упаковка", "шт", 420, 950),
    Item("Работа автокрана", "Подряд", "смена", 21000, 64000),
)

CATEGORIES = tuple(dict.fromkeys(item.category for item in ITEMS))
