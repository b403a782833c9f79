"""A small table of labelled URLs, invented in the manner of pages to keep and pages to block."""

ALLOWED = """
https://www.city-library.example.org/catalogue/history
https://news.harbour-times.example.net/world/2021/05/elections
https://blog.weaver.example.com/en/notes-on-looms.html
http://docs.parser.example.org/guide/getting-started
https://www.university.example.net/departments/physics/
https://en.encyclopedia.example.com/wiki/Lighthouse
https://forum.gardeners.example.org/t/pruning-roses/412
http://www.museum.example.net/collection/item/3381
https://recipes.kitchen.example.com/soups/leek-and-potato
https://m.weather.example.org/forecast/lisbon
https://www.hospital.example.net/patients/visiting-hours
https://shop.bookseller.example.com/novels?page=2
https://archive.journal.example.org/volume/12/issue/3
http://travel.railway.example.net/timetable/north
https://www.council.example.com/planning/applications
https://blog.astronomer.example.org/2019/comets.html
https://help.mailbox.example.net/articles/filters
http://www.school.example.com/calendar/term-dates
https://science.magazine.example.org/biology/corals
https://www.theatre.example.net/season/programme
https://m.thread.example.com/en/25
https://www.other.example.org/fr/144.html
https://blog.station.example.net/de/612
http://www.reading.example.com/es/978
https://heather.example.org/en/853/
http://www.brother.example.net/en/471
https://m.nation.example.com/fr/825
http://weathered.example.org/en/453
""".split()

BLOCKED = """
http://casino-royal.example.org/bonus/spins
https://www.win-casino.example.net/en/14
http://online-casino.example.com/jackpot
https://best-casino-slots.example.org/play
http://cheap-meds.example.net/order/pills
https://www.discount-pills.example.com/en/728
http://cheap-viagra.example.org/buy-now
https://pills-online.example.net/no-prescription
http://free-bets.example.com/football/odds
https://m.sports-bets.example.org/en/27
http://bets-tips.example.net/sure-win
https://free-spins.example.com/claim
http://ads-server.example.org/click?id=7
https://ads.track-click.example.net/pixel
http://pop-ads.example.com/banner/88
https://ad-track.example.org/en/584
http://spam-links.example.net/page/1
https://link-farm.example.com/seo/backlinks
http://spam-blog.example.org/en/9
https://content-farm.example.net/top-10
http://xxx-videos.example.com/watch
https://adult-cams.example.org/live
http://hot-singles.example.net/chat
https://free-porn.example.com/en/2
http://cheap-replica.example.org/watches
https://payday-loans.example.net/apply-fast
http://poker-win.example.com/tables
https://crack-keygen.example.org/download
""".split()
